"""Toxicity scores on held-out documents, and on odd tables."""

import random

from pyspark.sql import functions as F

from vintage.llm import toxicity


def test_unseen_documents_are_told_apart(spark):
    # Made-up texts: two rude words, or a pair of harmless words next to each other, make a text toxic.
    rng, rows, labels = random.Random(8), [], []
    words = [f"word{i}" for i in range(400)]
    for i in range(1500):
        text, toxic = rng.choices(words, k=rng.randint(20, 80)), i % 4 == 0
        text[3:5] = rng.choice([["oaf", "word9"], ["you", "Lout!"], ["go", "away"]]) if toxic else ["go", "word7"]
        text[9] = "away" if text[3] != "go" else text[9]
        rows.append((i, " ".join(text), "toxic" if toxic else "fine"))
        labels.append((i, int(toxic), "clashing name"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic string")
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int, text string")
    # Wrong labels of held-out documents must not change anything.
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    hidden = known.withColumn("toxic", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    scored = {r.doc_id: r for r in toxicity.toxic_documents(docs, hidden).collect()}
    assert scored == {r.doc_id: r for r in toxicity.toxic_documents(docs, known).collect()}
    tested = [(scored[i].predicted, toxic) for i, toxic, _ in labels if scored[i].held_out]
    assert 200 < len(tested) < 400
    assert sum(p == t for p, t in tested) / len(tested) > 0.97
    assert all(0 <= r.score <= 1 for r in scored.values())


def test_odd_rows(spark):
    # Made-up texts.
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "oaf"), (3, "oaf"), (3, "oaf"), (4, "oaf " * 300_000)],
                                 "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0), (3, 1), (3, None), (3, 0), (None, 1), (9, 1)], "doc_id bigint, toxic int")
    rows = toxicity.toxic_documents(docs, labels).collect()
    assert len(rows) == 6 and all(r.score is not None and r.held_out is not None for r in rows)
    assert {r.score for r in toxicity.toxic_documents(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.toxic_documents(docs.limit(0), labels).count() == 0
