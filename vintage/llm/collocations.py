"""Phrases whose words belong together, by partitioned mining of frequent phrases.

The texts are dealt to ``SHARDS`` shards.  A phrase that occurs ``min_count`` times in all
occurs at least ``min_count / SHARDS`` times in one of them.  So every shard is mined
completely at that lower limit, the phrases frequent in any shard are joined to one set, and
all phrases of this set are then counted exactly over all texts.

The tasks of a shard mine together, one group of lengths after another: a phrase can only be
frequent if the phrases without its first and without its last word are.  What is known to be
frequent so far is kept as a bitmap of phrase hashes, of a fixed size, which every task gets.
Phrases that share a bit with a frequent one are counted in vain, and fall below ``min_count``.
What a task sends grows with its texts only, however large the collection is.

A phrase is scored at each place where it can be cut in two, by how much more often the parts
meet than if they were independent; the lowest score counts.

Odd rows: null and empty texts have no words, a null language is ``und``, repeated rows count
each time, phrases of equal score and count are ranked by their bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.llm.key_bitmap import ADDRESS_BITS, key_bitmap, may_hold
from vintage.llm.words import utf8_texts
from vintage.sources.tables import job_folder

MIN_COUNT = 100
LONGEST = 5
MINED_TOGETHER = ((1, 1), (2, 2), (3, LONGEST))
MOST_PHRASES = 2_000
SHARDS = 2
CHUNK_BYTES = 16 << 20
SALTS = 64
BREAK = b"."  # stands for every character that ends a piece, so no word is equal to it
LOWER_AND_BREAK = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9)


class Chunk:
    """The words of many texts of one language as numbers, 0 for a break."""

    def __init__(self, texts: list[bytes], lang: str):
        joined = BREAK.join(texts).translate(LOWER_AND_BREAK).replace(BREAK, b" . ")
        coded = pc.ascii_split_whitespace(pa.array([b". " + joined + b" ."], pa.binary()).view(pa.string())).flatten().dictionary_encode()
        is_word = np.array([w not in (b"", BREAK) for w in coded.dictionary.cast(pa.binary()).to_pylist()])
        numbers = np.where(is_word, np.cumsum(is_word), 0).astype(np.int32)[coded.indices.to_numpy()]
        self.words = coded.dictionary.filter(pa.array(is_word))
        self.numbers, self.lang = numbers, lang
        self.n = int(np.count_nonzero(numbers))

    def hashes(self) -> np.ndarray:
        """The 64-bit hashes of all words by their number; they depend on the language."""
        salt = blake2b(self.lang.encode(), digest_size=16).digest()
        texts = [b"", *self.words.cast(pa.binary()).to_pylist()]
        return np.fromiter((int.from_bytes(blake2b(w, digest_size=8, salt=salt).digest()) for w in texts), np.uint64, len(texts))


def _phrases(chunk: Chunk, bitmap: np.ndarray, new: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the length, where each phrase first starts, its hash and its count.

    Phrases shorter than ``new`` words count if they are in the bitmap, longer ones if both phrases
    that are shorter by a word do.
    """
    def chosen(hashes: np.ndarray, length: int) -> np.ndarray:
        if length >= new:
            return np.ones(len(hashes), bool)
        return may_hold(bitmap, hashes)

    numbers, counts = chunk.numbers, np.bincount(chunk.numbers, minlength=len(chunk.words) + 1)
    by_word = chunk.hashes()
    words = np.flatnonzero(chosen(by_word, 1) & (counts > 0) & (np.arange(len(counts)) > 0))
    first = np.empty(len(counts), np.int64)
    first[numbers[::-1]] = np.arange(len(numbers))[::-1]
    yield 1, first[words], by_word[words], counts[words]

    # ``at`` is where a phrase of the last length starts, ``codes`` which one, by its place in ``hashes``.
    code, hashes = np.full(len(counts), -1, np.int64), by_word[words]
    code[words] = np.arange(len(words))
    at = np.flatnonzero(code[numbers] >= 0)
    codes = code[numbers[at]]
    for length in range(2, longest + 1):
        # Both shorter phrases have to be there: the one from here and the one from the next word.
        both = np.flatnonzero(np.diff(at) == 1)
        if not len(both):
            return
        at, before, keys = at[both], codes[both], codes[both] * len(hashes) + codes[both + 1]
        _, where, which, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        hashes = (hashes[before[where]] * np.uint64(0x9E3779B97F4A7C15) ^ by_word[numbers[at[where] + length - 1]]) * np.uint64(0xD6E8FEB86659FD93)
        keep = chosen(hashes, length)
        yield length, at[where[keep]], hashes[keep], counts[keep]
        code, hashes = np.full(len(keep), -1, np.int64), hashes[keep]
        code[keep] = np.arange(len(hashes))
        at, codes = at[code[which] >= 0], code[which][code[which] >= 0]


def _chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[Chunk]:
    """The texts of a partition by language, whenever ``chunk_bytes`` have come together."""
    texts, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), utf8_texts(batch["text"]), strict=True):
            texts[lang].append(text)
            size += len(text)
            if size >= chunk_bytes:
                yield from (Chunk(t, one) for one, t in texts.items())
                texts, size = defaultdict(list), 0
    yield from (Chunk(t, one) for one, t in texts.items())


def frequent_in_a_shard(texts: DataFrame, min_count: int, address_bits: int = ADDRESS_BITS, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """A bitmap in which the bit of every phrase is set that reaches its share of ``min_count`` in a shard."""
    bitmap, context = np.zeros(1 << address_bits - 6, np.uint64), texts.sparkSession.sparkContext
    for new, longest in MINED_TOGETHER:
        shared = context.broadcast(bitmap)

        def mine(batches: Iterator[pa.RecordBatch], shared=shared, new=new, longest=longest) -> Iterator[pa.RecordBatch]:
            shard = TaskContext.get().partitionId() % SHARDS
            for chunk in _chunks(batches, chunk_bytes):
                for length, _, hashes, counts in _phrases(chunk, shared.value, new, longest):
                    if length >= new:
                        yield pa.RecordBatch.from_pydict({"shard": np.full(len(hashes), shard, np.int32), "hash": hashes.view(np.int64),
                                                          "n": counts.astype(np.int64)})

        mined = texts.mapInArrow(mine, "shard int, hash bigint, n bigint").groupBy("shard", "hash").agg(F.sum("n").alias("n"))
        bitmap = bitmap | key_bitmap(mined.where(F.col("n") * SHARDS >= min_count).select("hash"), address_bits)
    return bitmap


def phrase_counts(texts: DataFrame, bitmap: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and ``a`` of the phrases in the bitmap; phrase ``null`` counts all words."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, chunk_bytes):
            def rows(phrases: pa.Array, length: int, counts: np.ndarray, lang: str = chunk.lang) -> pa.RecordBatch:
                return pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(counts), pa.string()), "phrase": phrases,
                    "n_words": np.full(len(counts), length, np.int32), "a": counts.astype(np.int64)})

            yield rows(pa.nulls(1, pa.string()), 0, np.array([chunk.n]))
            for length, starts, _, counts in _phrases(chunk, shared.value, LONGEST + 1, LONGEST):
                words = [chunk.words.take(pa.array(chunk.numbers[starts + i] - 1)) for i in range(length)]
                yield rows(pc.binary_join_element_wise(*words, " "), length, counts)

    counted = texts.mapInArrow(count, "lang string, phrase string, n_words int, a bigint")
    return counted.groupBy("lang", "phrase", "n_words").agg(F.sum("a").alias("a"))


def _salt(phrase: str) -> Column:
    return F.pmod(F.xxhash64(phrase), F.lit(SALTS)).cast("int")


def _words(phrase: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def scored_phrases(frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """The phrases of two words and more with ``l`` and ``r`` of their weakest cut, ``n`` and ``score``.

    The parts of a phrase are frequent phrases too.  A common word is a part of very many, so
    the short side of the join is repeated for each of ``SALTS`` salts; so are the totals.
    """
    phrases = frequent.where("n_words > 1")
    sides = F.explode(F.expr("flatten(transform(sequence(1, n_words - 1), k -> array("
                             "named_struct('k', k, 'is_left', true, 'start', 1, 'size', k), "
                             "named_struct('k', k, 'is_left', false, 'start', k + 1, 'size', n_words - k))))"))
    parts = phrases.select("lang", "phrase", "a", sides.alias("side")).select(
        "lang", "phrase", "a", "side.k", "side.is_left", _words(F.col("phrase"), F.col("side.start"), F.col("side.size")).alias("part"),
        F.when(F.col("side.size") == 1, _salt("phrase")).otherwise(0).alias("salt"))
    salts = F.explode(F.when(F.col("n_words") == 1, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0))))
    known = frequent.select("lang", F.col("phrase").alias("part"), F.col("a").alias("count"), salts.alias("salt"))
    cuts = parts.join(known, ["lang", "part", "salt"]).groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("is_left"), F.col("count"))).alias("l"), F.max(F.when(~F.col("is_left"), F.col("count"))).alias("r"))
    exact = "cast(1000 * cast(a as decimal(17)) * cast(n as decimal(17)) div (cast(l as decimal(19)) * cast(r as decimal(19))) as bigint)"
    n_by_salt = totals.select("lang", "n", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    scored = cuts.withColumn("salt", _salt("phrase")).join(n_by_salt, ["lang", "salt"]).withColumn("score", F.expr(exact))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def inside_longer(frequent: DataFrame, percent: int = 100) -> DataFrame:
    """Phrases that lie inside a longer one which has at least ``percent`` of their count."""
    inner = F.explode(F.expr("flatten(transform(sequence(2, n_words - 1), size -> transform(sequence(1, n_words - size + 1), "
                             "start -> named_struct('start', start, 'size', size))))"))
    parts = frequent.where("n_words > 2").select("lang", "a", "phrase", inner.alias("inner")).select(
        "lang", "a", _words(F.col("phrase"), F.col("inner.start"), F.col("inner.size")).alias("phrase"))
    longest = parts.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return frequent.join(longest, ["lang", "phrase"]).where(F.col("longer") * 100 >= F.col("a") * percent).select("lang", "phrase")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
                 most: int = MOST_PHRASES, chunk_bytes: int = CHUNK_BYTES, address_bits: int = ADDRESS_BITS) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text")).where(F.length("text") > 0)
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    texts = texts.coalesce(max(1, -(-total // chunk_bytes)))
    counts = phrase_counts(texts, frequent_in_a_shard(texts, min_count, address_bits, chunk_bytes), chunk_bytes)
    folder = job_folder(spark, "phrases")
    counts.where((F.col("a") >= min_count) | F.col("phrase").isNull()).write.parquet(folder)
    stored = spark.read.schema(counts.schema).parquet(folder)
    frequent, totals = stored.where("phrase is not null"), stored.where("phrase is null").select("lang", F.col("a").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = scored_phrases(frequent, totals).join(inside_longer(frequent), ["lang", "phrase"], "left_anti")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
