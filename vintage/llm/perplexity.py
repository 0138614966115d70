"""Quality by perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated, modified Kneser-Ney word bigram model over all
words of the trusted documents; words outside it share the probability of one
word that never followed another.  Words and pairs are known by 64-bit hashes.

The log-probability of a text is a sum over its words and pairs: every known word
adds how much more likely it is than an unseen one, and every known pair what its
own count adds.  These entries stay in Spark and are split into shards.  Documents
look up the ``FREQUENT`` most frequent entries at once and send the hashes of the
rest that a bitmap of all keys may hold, packed, to the shards, so no task needs the whole model.

Texts that a model was trained on look too easy to it.  So the counts of a trusted
document are taken off when it is scored, and a tenth of the trusted documents, by
hash of the id, is held out.  A document is kept if its perplexity lies between the
two ``QUANTILES`` of the held-out documents in its language: above are texts unlike
the trusted ones, below are repetitive ones.

Odd rows: texts without words have no perplexity and are not kept; a language
without held-out documents uses the quantiles of all of them; rows with equal ids
and repeated rows share one perplexity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.llm.key_bitmap import key_bitmap, may_hold
from vintage.sources.tables import job_folder

QUANTILES = (0.005, 0.99)
HELD_OUT = 10
PAIRS_PER_SHARD = 2_000_000
LEAST_SHARDS = 8
FREQUENT = 250_000
BROADCAST_IDS = 1_000_000
TEXTS_AT_ONCE = 1_000
# A word has a ``value``; a pair has the ``factor`` that turns its discounted count into a share.
ENTRY = np.dtype([("key", "<i8"), ("n", "<i8"), ("value", "<f4"), ("factor", "<f4")])
PACKED = "shard int, doc_id bigint, own boolean, keys binary, counts binary, log_p double, n_words bigint"


@lru_cache(2**18)
def word_id(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True)


EDGE = word_id(b"")  # before the first word and after the last


def _ids(text: bytes | None) -> np.ndarray:
    """The ids of all words, after the edge."""
    words = (text or b"").lower().split()
    return np.fromiter((EDGE, *map(word_id, words)), np.int64, len(words) + 1)


def _pair_keys(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    bits = first.view(np.uint64)
    return (bits << np.uint64(1) | bits >> np.uint64(63)).view(np.int64) ^ last


def _pair_key(first, last):
    """The same for columns."""
    return F.shiftleft(first, 1).bitwiseOR(F.shiftrightunsigned(first, 63)).bitwiseXOR(last)


def pair_counts(trusted: DataFrame) -> DataFrame:
    """How often each word follows another: ``first``, ``last`` and ``n``."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids = [_ids(t.as_py()) for t in batch["bytes"].slice(start, TEXTS_AT_ONCE)]
                yield pa.RecordBatch.from_pydict({"first": np.concatenate([i[:-1] for i in ids]),
                                                  "last": np.concatenate([i[1:] for i in ids])})

    counts = trusted.select("bytes").mapInArrow(pairs, "first bigint, last bigint").groupBy("first", "last").agg(F.count("*").alias("n"))
    folder = job_folder(trusted.sparkSession, "word-pairs")
    counts.write.parquet(folder)
    return trusted.sparkSession.read.schema(counts.schema).parquet(folder)


def discounts_of(counts: DataFrame) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and from 3."""
    of_counts = {r.n: r.pairs for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("pairs")).collect()}
    n1, n2, n3, n4 = (max(1, of_counts.get(i, 0)) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    discounts = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [1, 0.95, 1.9, 2.9])
    discounts[0] = 0
    return discounts


def model_entries(counts: DataFrame, discounts: np.ndarray) -> tuple[DataFrame, float]:
    """The entries of all words and pairs, and the log-probability of an unseen word after an unseen one."""
    taken = sum(F.when(F.least("n", F.lit(3)) == i, float(discounts[i])).otherwise(0.0) for i in (1, 2, 3))
    before = counts.groupBy(F.col("first").alias("word")).agg(F.sum("n").alias("total"), F.sum(taken).alias("taken"))
    after = counts.groupBy(F.col("last").alias("word")).agg(F.sum("n").alias("n"), F.count("*").alias("follows"))
    known = after.agg(F.coalesce(F.sum("follows"), F.lit(0)), F.count("*")).first()
    mass = known[0] + 0.5 * (known[1] + 1)

    weight = F.coalesce(F.log(F.col("taken") / F.col("total")), F.lit(0.0))
    words = before.join(after, "word", "full").select(
        F.col("word").alias("key"), F.coalesce("n", "total").alias("n"),
        (weight + F.log(2 * F.coalesce("follows", F.lit(0)) + 1)).alias("value"), F.lit(0.0).alias("factor"))
    # No word comes after the last one, so its weight is taken back.
    ends = before.select(_pair_key(F.col("word"), F.lit(EDGE)), "total", -weight, F.lit(0.0))
    pairs = (counts.join(before.withColumnRenamed("word", "first").select("first", "taken"), "first")
             .join(after.withColumnRenamed("word", "last").select("last", "follows"), "last")
             .select(_pair_key(F.col("first"), F.col("last")), "n", F.lit(0.0), mass / (F.col("taken") * (F.col("follows") + 0.5))))
    return words.union(ends).union(pairs), math.log(0.5 / mass)


class Lookup:
    """Entries in the order of their keys."""

    def __init__(self, entries: np.ndarray, discounts: np.ndarray):
        self.entries, self.discounts = entries[np.argsort(entries["key"])], discounts
        self.keys = np.ascontiguousarray(self.entries["key"])

    def gains(self, keys: np.ndarray, n: np.ndarray, own: np.ndarray | bool) -> tuple[np.ndarray, np.ndarray]:
        """What keys that occur ``n`` times in a text add to its log-probability, and which are known.

        If the text is one of the model's ``own``, its counts are taken off first.
        """
        if not len(self.keys):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known, entry = self.keys[at] == keys, self.entries[at]
        left = np.where(known, np.maximum(entry["n"] - n * own, 0), 0)
        share = (left - self.discounts[np.minimum(left, 3)]) * entry["factor"]
        return np.where(left > 0, n * (entry["value"] + np.log1p(share)), 0.0), known


def _entries(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    entries = np.empty(batch.num_rows, ENTRY)
    for name in ENTRY.names:
        entries[name] = batch[name].to_numpy()
    return entries


def _unpacked(column: pa.Array, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def perplexities(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``perplexity`` of all texts with words; ``own`` marks those that were counted."""
    discounts = discounts_of(counts)
    entries, unseen = model_entries(counts, discounts)
    folder = job_folder(texts.sparkSession, "word-model")
    entries.write.parquet(folder)
    entries = texts.sparkSession.read.schema(entries.schema).parquet(folder)
    known_keys = texts.sparkSession.sparkContext.broadcast(key_bitmap(entries.select("key")))
    frequent = Lookup(_entries(entries.orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow()), discounts)
    shards = max(LEAST_SHARDS, entries.count() // PAIRS_PER_SHARD)
    kinds = [pa.int32(), pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.float64(), pa.int64()]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          [f.split()[0] for f in PACKED.split(", ")])

    def by_shard(keys: np.ndarray) -> tuple[np.ndarray, list[int]]:
        order = np.argsort(keys % shards, kind="stable")
        return order, [0, *np.cumsum(np.bincount(keys % shards, minlength=shards)).tolist()]

    def send_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _entries(batch)
            order, cuts = by_shard(found["key"])
            yield packed([(s, None, None, found[order[a:b]].tobytes(), None, None, None) for s, (a, b) in enumerate(pairwise(cuts)) if b > a])

    def send_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, rows = batch.slice(start, TEXTS_AT_ONCE), []
                for doc_id, own, text in zip(part["doc_id"].to_pylist(), part["own"].to_pylist(), part["bytes"], strict=True):
                    ids = _ids(text.as_py())
                    if len(ids) == 1:
                        continue
                    keys, n = np.unique(np.concatenate([ids, _pair_keys(ids, np.append(ids[1:], EDGE))]), return_counts=True)
                    gains, known = frequent.gains(keys, n, own)
                    # The shards can only add something for keys of the model.
                    sent = ~known & may_hold(known_keys.value, keys.view(np.uint64))
                    log_p, keys, n = gains.sum() + unseen * (len(ids) - 1), keys[sent], n[sent]
                    order, cuts = by_shard(keys)
                    keys, n = keys[order].tobytes(), n[order].astype("<i4").tobytes()
                    rows += [(s, doc_id, own, keys[8 * a:8 * b], n[4 * a:4 * b], 0.0 if s else log_p, 0 if s else len(ids) - 1)
                             for s, (a, b) in enumerate(pairwise(cuts)) if b > a or not s]
                yield packed(rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, model = None, [], Lookup(np.empty(0, ENTRY), discounts)
        for batch in batches:
            kind = 2 * batch["shard"].to_numpy() + batch["counts"].is_valid().to_numpy(zero_copy_only=False)
            for start, end in pairwise(np.unique([0, *np.flatnonzero(np.diff(kind)) + 1, len(kind)]).tolist()):
                rows = batch.slice(start, end - start)
                if kind[start] // 2 != shard:
                    shard, parts, model = kind[start] // 2, [], Lookup(np.empty(0, ENTRY), discounts)
                if not kind[start] % 2:
                    parts.append(_unpacked(rows["keys"], ENTRY))
                    continue
                if parts:
                    model, parts = Lookup(np.concatenate(parts), discounts), []
                text = np.repeat(np.arange(end - start), pc.binary_length(rows["keys"]).to_numpy() // 8)
                own = rows["own"].to_numpy(zero_copy_only=False)[text]
                gains, _ = model.gains(_unpacked(rows["keys"], "<i8"), _unpacked(rows["counts"], "<i4"), own)
                log_p = rows["log_p"].to_numpy() + np.bincount(text, gains, minlength=end - start)
                yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "log_p": log_p, "n_words": rows["n_words"]})

    sent = entries.mapInArrow(send_entries, PACKED).union(texts.select("doc_id", "own", "bytes").mapInArrow(send_keys, PACKED))
    dealt = sent.withColumn("is_text", F.col("counts").isNotNull()).repartition(shards, "shard").sortWithinPartitions("shard", "is_text")
    scored = dealt.drop("is_text").mapInArrow(score, "doc_id bigint, log_p double, n_words bigint")
    return scored.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.exp(-F.sum("log_p") / F.sum("n_words")).alias("perplexity"))


def perplexity_verdicts(docs: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Per document: ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``lowest``, ``highest`` and ``kept``."""
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(lang).alias("lang"), F.col(text).cast("binary").alias("bytes"))
    ids = trusted_ids.select(F.col(trusted_ids.columns[0]).cast("bigint").alias("doc_id")).distinct().withColumn(
        "held_out", F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0).checkpoint()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    marked = texts.join(ids, "doc_id", "left").withColumn("own", F.coalesce(~F.col("held_out"), F.lit(False)))
    found = perplexities(marked, pair_counts(marked.where("own"))).checkpoint()
    placed = texts.select("doc_id", "lang").join(found, "doc_id", "left")
    held_out = placed.join(ids.where("held_out"), "doc_id", "left_semi")
    limits = F.percentile_approx("perplexity", F.array(*map(F.lit, QUANTILES)), 10_000)
    by_lang = held_out.where("lang is not null").groupBy("lang").agg(limits.alias("own_limits"))
    judged = placed.join(by_lang, "lang", "left").join(F.broadcast(held_out.agg(limits.alias("all_limits"))))
    limits = F.coalesce("own_limits", "all_limits")
    return judged.select("doc_id", "lang", "n_words", "perplexity", limits[0].alias("lowest"), limits[1].alias("highest")).withColumn(
        "kept", F.coalesce(F.col("perplexity").between(F.col("lowest"), F.col("highest")), F.lit(False)))
