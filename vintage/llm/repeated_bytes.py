"""Removal of long byte strings that already occurred in the collection.

Works like a suffix array built by refining buckets, restricted to what
strings of ``LENGTH`` bytes can share.

* Initial buckets: every position gets the identifier of its q-gram.  The
  identifier of twice the length combines those of a position and of a later
  offset, and so on up to ``LENGTH`` bytes; updates are reused at each step.
* Two equal strings have the same least q-gram identifier, so neighbouring
  positions with the same least identifier form one range, and only ranges
  that share it are compared (one row for about 35 positions).
* A range whose bytes occurred earlier is removed whole.  Ranges that share the
  identifier but not all bytes are refined: cut at fixed offsets from the least
  q-gram into ranges of at most 17 positions, which share at least 84 bytes,
  and those that still agree in part into single positions.

Identifiers are 64-bit hashes; ranges are equal when two of them are.

Odd rows: null and empty texts have no bytes and no removals.  Matches never
cross documents.  A null id counts as the smallest.  Rows with equal ids and
texts count as one document, so repeated rows keep the same bytes; different
texts with one id, or without ids, are documents of their own, in the order of
their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LENGTH = 100
GRAM = 32
_GRAMS_IN_STRING = LENGTH - GRAM + 1
_BYTE_IDS = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64)

WIDTHS = (17, 1)

# ``span`` holds the first position of a range and, in its last seven bits, its size.
RANGE_TYPE = "common bigint, content bigint, place_doc bigint, place_text bigint, span bigint"
PLACE = ("place_doc", "place_text")
RESULT_TYPE = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _joined(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The identifier of two neighbouring or overlapping parts."""
    ids = first * np.uint64(0x9E3779B97F4A7C15)
    ids += later
    ids ^= ids >> np.uint64(29)
    return ids


def identifiers(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Identifiers of the q-gram, of 64 bytes and of the full string at each position."""
    ids, size = _BYTE_IDS[np.frombuffer(text, np.uint8)], 1
    grams = ids
    while size < 64:
        if size == GRAM:
            grams = ids
        ids, size = _joined(ids[:-size], ids[size:]), 2 * size
    return grams, ids, _joined(ids[:len(text) - LENGTH + 1], ids[LENGTH - size:])


def _least_in_string(grams: np.ndarray) -> np.ndarray:
    """The least q-gram identifier inside the string at each position."""
    least, size = grams, 1
    while 2 * size <= _GRAMS_IN_STRING:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    rest = _GRAMS_IN_STRING - size
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def _first_least(grams: np.ndarray) -> np.ndarray:
    """Where the first q-gram with the least identifier of the string at each position starts."""
    least, at, size = grams, np.arange(len(grams)), 1
    while size < _GRAMS_IN_STRING:
        step = min(size, _GRAMS_IN_STRING - size)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least, size = np.where(later, least[step:], least[:-step]), size + step
    return at


def ranges(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least identifier, content identifier and span of each range of neighbouring positions."""
    grams, _, strings = identifiers(text)
    least = _least_in_string(grams)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    sizes = np.diff(np.append(starts, len(least)))
    if sizes.max() > _GRAMS_IN_STRING:  # periodic text: cut long ranges so that both ends cover each
        pieces = -(-sizes // _GRAMS_IN_STRING)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        ends = np.repeat(starts + sizes, pieces)
        starts = np.repeat(starts, pieces) + number * _GRAMS_IN_STRING
        sizes = np.minimum(ends - starts, _GRAMS_IN_STRING)
    return least[starts], _content(strings, starts, sizes), starts * 128 + sizes


def _content(strings: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return _joined(strings[starts], strings[starts + sizes - 1]) + sizes.astype(np.uint64)


def _positions(spans) -> np.ndarray:
    """All positions of a list of spans."""
    spans = np.asarray(spans, np.int64)
    starts, sizes = spans >> 7, spans & 127
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def refined_ranges(text: bytes, spans: list[int], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same as ``ranges`` for ``spans`` only, cut into ranges of at most ``width`` positions.

    The common identifier covers the bytes that all strings of a range share.
    Positions whose string started earlier in the text are left out.
    """
    grams, halves, strings = identifiers(text)
    wanted = np.zeros(len(strings), bool)
    wanted[_positions(spans)] = True
    wanted[repeats_inside(strings)] = False
    at = np.flatnonzero(wanted)
    if width == 1 or not len(at):
        return strings[at], strings[at], at * 128 + 1
    anchor = _first_least(grams)[at]
    cut = (anchor - at) // width
    new = np.flatnonzero((np.diff(at, prepend=-9) != 1) | (np.diff(anchor - width * cut, prepend=-9) != 0))
    shared = (anchor - width * cut)[new]
    common = _joined(halves[shared], halves[shared + LENGTH - width + 1 - 64]) + cut[new].astype(np.uint64)
    sizes = np.diff(np.append(new, len(at)))
    return common, _content(strings, at[new], sizes), at[new] * 128 + sizes


def repeats_inside(strings: np.ndarray) -> np.ndarray:
    """Positions whose string started earlier in the same text."""
    ordered = np.sort(strings)
    if not (ordered[1:] == ordered[:-1]).any():
        return np.zeros(0, np.int64)
    again = np.ones(len(strings), bool)
    again[np.unique(strings, return_index=True)[1]] = False
    return np.flatnonzero(again)


def _range_rows(width: int | None):
    """A ``mapInArrow`` function: all ranges of the texts, or those in ``differ`` cut to ``width``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for i, place in enumerate(zip(*(batch[name].to_pylist() for name in PLACE), strict=True)):
                text = batch["bytes"][i].as_py() or b""
                if len(text) >= LENGTH:
                    one = ranges(text) if width is None else refined_ranges(text, batch["differ"][i].as_py(), width)
                    found.append((*one, *(np.full(len(one[0]), part, np.int64) for part in place)))
            if found:
                common, content, spans, docs, texts = (np.concatenate(part) for part in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(common.view(np.int64)), pa.array(content.view(np.int64)), pa.array(docs),
                     pa.array(texts), pa.array(spans)], [field.split()[0] for field in RANGE_TYPE.split(", ")])

    return rows


def kept_bytes(text: bytes, starts: np.ndarray) -> tuple[bytes, int]:
    """What is left without the strings at ``starts``, and the number of removed runs."""
    edges = np.zeros(len(text) + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + LENGTH, -1)
    removed = np.cumsum(edges[:-1]) > 0
    runs = int(np.count_nonzero(removed[1:] & ~removed[:-1])) + bool(len(removed) and removed[0])
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), runs


def _results(texts: pa.Array, *copies: pa.Array) -> pa.Array:
    rows = []
    for text, *spans in zip(texts, *copies, strict=True):
        text = text.as_py() or b""
        if len(text) < LENGTH:
            rows.append((len(text), 0, 0, hashlib.sha256(text).hexdigest()))
            continue
        again = [span for part in spans for span in part.as_py() or ()]
        starts = np.concatenate([repeats_inside(identifiers(text)[2]), _positions(again)])
        kept, runs = kept_bytes(text, np.unique(starts))
        rows.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    columns = list(zip(*rows, strict=True)) or [()] * 4
    kinds = [pa.int64()] * 3 + [pa.string()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      [f.split()[0] for f in RESULT_TYPE.split(", ")])


def _compared(ranges_found: DataFrame) -> DataFrame:
    """Per document, the spans that occurred earlier and those that agree with others only in part."""
    sharing = Window.partitionBy("common")
    alike = Window.partitionBy("common", "content").orderBy(*PLACE, "span")
    is_copy, differ = F.rank().over(alike) > 1, F.min("content").over(sharing) != F.max("content").over(sharing)
    return (ranges_found.select(*PLACE, "span", is_copy.alias("is_copy"), differ.alias("differ"))
            .where("is_copy or differ").groupBy(*PLACE).agg(
                F.collect_list(F.when(F.col("is_copy"), F.col("span"))).alias("copies"),
                F.collect_list(F.when(~F.col("is_copy"), F.col("span"))).alias("differ")))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, its bytes, removed bytes and runs, and the digest of the rest.

    The texts are dealt out by id and hash once, and all passes over them read that one
    exchange; so every use keeps the same columns.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    no_id = F.lit(-2**63).cast("bigint")
    texts = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), no_id).alias("place_doc"),
                        F.xxhash64(F.col(text).cast("binary")).alias("place_text"),
                        F.col(text).cast("binary").alias("bytes")).repartition(parts, *PLACE)

    levels = [_compared(texts.mapInArrow(_range_rows(None), RANGE_TYPE))]
    for width in WIDTHS:
        partly = texts.join(levels[-1], [*PLACE]).where(F.size("differ") > 0)
        levels.append(_compared(partly.mapInArrow(_range_rows(width), RANGE_TYPE)))

    joined = texts
    for number, level in enumerate(levels):
        both = F.concat("copies", F.filter("differ", lambda _: F.lit(False)))
        joined = joined.join(level.select(*PLACE, both.alias(f"copies_{number}")), [*PLACE], "left")
    result = F.arrow_udf(_results, RESULT_TYPE)("bytes", *(f"copies_{number}" for number in range(len(levels))))
    return joined.select(F.nullif("place_doc", no_id).alias("doc_id"), result.alias("result")).select("doc_id", "result.*")
