"""From raw documents to token ids in five stages.

Quality rules, near-duplicates, benchmark decontamination, personal data and
SentencePiece encoding, in this order.  Every stage takes (spark, docs,
data_dir) and works on all that the stage before it kept; its result is written
as Parquet and read again, so a lost executor costs one stage at most.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.llm import benchmark_matches, jaccard_join, piece_transducer, quality_rules, queries, surrogates
from vintage.sources.tables import job_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rule and the cascade."""
    return docs.where(quality_rules.quality_verdicts("text", quality_rules.plan_cascade(docs)).getField("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least id of each component of near-duplicates."""
    first = jaccard_join.similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    items = benchmark_matches.matched_items("text", queries.table(spark, data_dir, "benchmark"))
    return docs.where(F.size(items) == 0)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and the length brought up to date."""
    changed = surrogates.replace_personal_data(docs, queries.surrogate_key())
    return changed.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document that is left."""
    model = piece_transducer.ship_model(spark, queries.piece_model())
    return docs.select("doc_id", "lang", "source", piece_transducer.encode_pieces("text", model).alias("piece_ids"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the last result."""
    docs, folder = queries.table(spark, data_dir, "documents"), job_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
