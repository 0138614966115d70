"""Fill-in-the-middle examples: a text cut at two places and put together in another order.

The places where a text may be cut are the starts of its characters and its end.  They are
kept as a compressed set of byte offsets: one container for every 65,536 bytes, stored as
runs, as a list or as a bitmap, whichever is smallest, with the number of places before it.
The k-th cut is then found by a search over the containers and a selection inside one.

A hash of the document's key chooses the cuts and the form: ``psm`` is prefix, suffix,
middle, ``spm`` is suffix, prefix, middle, each part behind its marker, and ``plain`` leaves
the text as it is.  Equal keys and texts always give equal examples.

Odd rows: a null text counts as empty; empty texts, and texts that hold a marker already,
stay plain; a null key is hashed as an empty one.  Texts of any length are cut, and the set
takes at most an eighth of their bytes for each container.
"""

from __future__ import annotations

from bisect import bisect_right
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vintage.llm.words import utf8_texts

BLOCK = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
EXAMPLE_TYPE = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class Runs(NamedTuple):
    """Unbroken runs of places: where each starts and how many places lie before it."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


class Places(NamedTuple):
    """Every place by its offset."""

    offsets: np.ndarray

    def select(self, k: int) -> int:
        return int(self.offsets[k])


class Bitmap(NamedTuple):
    """One bit for every byte, and the number of places before each group of eight."""

    bits: np.ndarray
    before: np.ndarray

    def select(self, k: int) -> int:
        group = int(np.searchsorted(self.before, k, side="right")) - 1
        return 8 * group + int(np.flatnonzero(np.unpackbits(self.bits[group:group + 1]))[k - self.before[group]])


def container(is_place: np.ndarray) -> Runs | Places | Bitmap:
    """The smallest of the three forms, at two bytes an offset."""
    edges = np.flatnonzero(np.diff(is_place, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    size = int(lengths.sum())
    if 2 * len(starts) <= min(size, BLOCK // 16):
        return Runs(starts.astype(np.uint16), np.cumsum(lengths) - lengths)
    if size <= BLOCK // 16:
        return Places(np.flatnonzero(is_place).astype(np.uint16))
    bits = np.packbits(is_place)
    ones = np.bitwise_count(bits).astype(np.int64)
    return Bitmap(bits, np.cumsum(ones) - ones)


class CutPlaces:
    """The byte offsets at which a UTF-8 text may be cut: before each character and at the end."""

    def __init__(self, text: bytes):
        self.blocks, self.before, self.size, self.end = [], [], 0, len(text)
        for start in range(0, len(text), BLOCK):
            is_place = np.frombuffer(text, np.int8, min(BLOCK, len(text) - start), start) >= -64
            if found := int(np.count_nonzero(is_place)):
                self.blocks.append((start, container(is_place)))
                self.before.append(self.size)
                self.size += found

    def select(self, k: int) -> int:
        """The offset before character ``k``, or the end of the text when there are only ``k``."""
        if k == self.size:
            return self.end
        block = bisect_right(self.before, k) - 1
        start, places = self.blocks[block]
        return start + places.select(k - self.before[block])


def infill(text: bytes, key: str, seed: int = 1) -> tuple[int, str, int | None, int | None, bytes]:
    """One example: characters, form, characters of prefix and middle, and the new text."""
    places = CutPlaces(text)
    n, digest = places.size, sha256(f"{seed}:{key}".encode()).digest()
    first, second, plain, order = (int.from_bytes(digest[i:i + 4]) for i in (0, 4, 8, 12))
    marked = any(marker.encode() in text for marker in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or plain % 100 >= 100 - PLAIN_PERCENT:
        return n, "plain", None, None, text
    low, high = sorted((first % (n + 1), second % (n + 1)))
    start, end = places.select(low), places.select(high)
    prefix, middle, suffix = PREFIX.encode() + text[:start], MIDDLE.encode() + text[start:end], SUFFIX.encode() + text[end:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", low, high - low, suffix + prefix + middle
    return n, "psm", low, high - low, prefix + suffix + middle


def infill_examples(text: Column | str, key: Column | str, seed: int = 1) -> Column:
    """A struct column (``EXAMPLE_TYPE``) with the example made of each text."""
    @F.arrow_udf(EXAMPLE_TYPE)
    def examples(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = [infill(t, k or "", seed) for t, k in zip(utf8_texts(texts), keys.to_pylist(), strict=True)]
        n, form, prefix, middle, output = zip(*rows, strict=True) if rows else [()] * 5
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
             pa.array(middle, pa.int64()), pa.array(output, pa.binary()).view(pa.string())],
            [field.split()[0] for field in EXAMPLE_TYPE.split(", ")])

    return examples(text, (F.col(key) if isinstance(key, str) else key).cast("string"))


def restored_text(form: Column | str, output: Column | str) -> Column:
    """The text that an example was made of."""
    form, output = (F.col(c) if isinstance(c, str) else c for c in (form, output))
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    first, second, third = (F.get(parts, i) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, third, second))
            .when(form == "spm", F.concat(second, third, first)).otherwise(output))
