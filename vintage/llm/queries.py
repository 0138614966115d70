"""One function per operator of this subpackage over a folder of tables.

Each takes a ``SparkSession`` and the folder that holds ``documents`` and the
other tables as Parquet, runs the operator over every row and whole texts with
production settings, and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.llm import (
    benchmark_matches, collocations, infilling, jaccard_join, page_wrappers, perplexity, piece_transducer,
    quality_rules, repeated_bytes, secrets, surrogates, toxicity,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model that ``SENTENCEPIECE_MODEL`` names, else the one in ``TOKENIZER_DIR``."""
    return os.environ.get("SENTENCEPIECE_MODEL") or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and verdict of the rule cascade for every document."""
    docs = table(spark, data_dir, "documents")
    cascade = quality_rules.plan_cascade(docs)
    verdict = quality_rules.quality_verdicts("text", cascade).alias("verdict")
    return docs.select("doc_id", verdict).select("doc_id", "verdict.*")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", secrets.secret_findings("text").alias("found")).select("doc_id", "found.*")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    model = piece_transducer.ship_model(spark, piece_model())
    encoded = table(spark, data_dir, "documents").select("doc_id", piece_transducer.encode_and_check("text", model).alias("found"))
    return encoded.select("doc_id", F.size("found.piece_ids").cast("long").alias("n_pieces"), "found.piece_ids", "found.round_trip")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document, within the edit budget."""
    items = benchmark_matches.matched_items("text", table(spark, data_dir, "benchmark"))
    found = table(spark, data_dir, "documents").select("doc_id", F.explode(items).alias("match"))
    return found.select("doc_id", "match.*")


def surrogate_key() -> bytes:
    """The secret in ``SURROGATE_KEY``, else a new random one, so that replacements differ between runs."""
    return os.environ.get("SURROGATE_KEY", "").encode() or os.urandom(32)


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key())


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 100-byte strings that started earlier in the collection."""
    return repeated_bytes.without_repeats(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of near-duplicates it belongs to."""
    return jaccard_join.similar_documents(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_wrappers.extracted_pages(table(spark, data_dir, "pages"))


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of every document, under a model of those labelled good and not toxic."""
    trusted = table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return perplexity.perplexity_verdicts(table(spark, data_dir, "documents"), trusted)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    return toxicity.toxic_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text made from it again."""
    docs = table(spark, data_dir, "documents")
    made = docs.select("doc_id", infilling.infill_examples("text", "doc_id").alias("example")).select("doc_id", "example.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(infilling.restored_text("form", "output").cast("binary"), 256).alias("restored_sha256"))
