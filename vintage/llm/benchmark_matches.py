"""Benchmark decontamination: items found in documents within an edit budget.

An item of ``m`` characters may differ from its copy by ``k`` edits, ``k``
being ``EDIT_RATE`` of ``m``.  Cut into ``k + 1`` pieces, at least one piece of
every such copy is intact (pigeonhole).  All pieces of a block of items form
one Aho-Corasick automaton, which finds them in one pass over a document; each
hit is verified with Myers' bit-parallel edit distance on the text around it.

Both sides are compared in lower case with single spaces between words.
Benchmarks are query sets: they are searched in blocks of at most
``BLOCK_CHARS``, so a larger benchmark costs more passes, not more memory.

Odd rows: null and empty texts match nothing; items shorter than
``MIN_ITEM_CHARS`` are too common to show a leak and are left out; equal items
are all reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDIT_RATE = 0.05
MIN_ITEM_CHARS = 30
BLOCK_CHARS = 8_000_000


class Match(NamedTuple):
    """An item in a document: its edit distance and where it ends in the normalised text."""

    item: int
    distance: int
    end: int


def normalized(text: str | None) -> str:
    """Lower case, words joined by single spaces."""
    return " ".join((text or "").lower().split())


def edit_distance_within(item: str, text: str, budget: int) -> tuple[int, int] | None:
    """Least edits between ``item`` and any substring of ``text``, and where that one ends.

    Myers' algorithm: one column of the distance table is two bit vectors.
    None if the least is over ``budget``.
    """
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    more, less, distance, best = full, 0, len(item), (budget + 1, 0)
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        vertical = equal | less
        diagonal = (((equal & more) + more) ^ more) | equal
        up, down = less | ~(diagonal | more) & full, more & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        more, less = down | ~(vertical | up) & full, up & vertical
        if distance < best[0]:
            best = distance, end
    return best if best[0] <= budget else None


class ItemSearch:
    """The pieces of a block of items as one automaton."""

    def __init__(self, items: list[str], edit_rate: float):
        self.items = items
        self.budgets = [int(edit_rate * len(item)) for item in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (item, budget) in enumerate(zip(items, self.budgets, strict=True)):
            cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(item[start:end], []).append((number, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> list[Match]:
        """The best match of each item in a normalised text."""
        best: dict[int, Match] = {}
        tried: set[tuple[int, int]] = set()
        for last, places in self.automaton.iter(text):
            for number, piece_end in places:
                start = last + 1 - piece_end  # where the item would start without edits
                if (number, start) in tried or number in best and best[number].distance == 0:
                    continue
                tried.add((number, start))
                item, budget = self.items[number], self.budgets[number]
                if text.startswith(item, start) and start >= 0:
                    best[number] = Match(number, 0, start + len(item))
                    continue
                left = max(0, start - budget)
                found = edit_distance_within(item, text[left:start + len(item) + budget], budget)
                if found and (number not in best or found[0] < best[number].distance):
                    best[number] = Match(number, found[0], left + found[1])
        return sorted(best.values())


def item_blocks(benchmark: DataFrame, item_id: str, text: str, block_chars: int = BLOCK_CHARS) -> Iterator[list]:
    """Blocks of (id, normalised text), each of at most ``block_chars`` characters or one item."""
    block, size = [], 0
    for row in benchmark.select(F.col(item_id).alias("id"), F.col(text).alias("text")).toLocalIterator():
        item = normalized(row.text)
        if len(item) < MIN_ITEM_CHARS:
            continue
        if block and size + len(item) > block_chars:
            yield block
            block, size = [], 0
        block.append((row.id, item))
        size += len(item)
    if block:
        yield block


_BUILT: dict[int, ItemSearch] = {}


def _block_matches(text: Column, block: list, id_type: str, edit_rate: float) -> Column:
    ids, items = [b[0] for b in block], [b[1] for b in block]
    key = hash((edit_rate, *items))

    @F.arrow_udf(f"array<struct<item_id:{id_type},distance:int,end:int>>")
    def found(texts: pa.Array) -> pa.Array:
        if key not in _BUILT:
            _BUILT.clear()
            _BUILT[key] = ItemSearch(items, edit_rate)
        search = _BUILT[key]
        rows = [[{"item_id": ids[m.item], "distance": m.distance, "end": m.end} for m in search.find(normalized(t))]
                for t in texts.to_pylist()]
        kind = pa.struct([("item_id", pa.array(ids).type), ("distance", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.list_(kind))

    return found(text)


def matched_items(text: Column | str, benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text",
                  edit_rate: float = EDIT_RATE, block_chars: int = BLOCK_CHARS) -> Column:
    """An array column of the benchmark items in each text, with distance and end position."""
    text = F.col(text) if isinstance(text, str) else text
    id_type = benchmark.schema[item_id].dataType.simpleString()
    empty = F.array().cast(f"array<struct<item_id:{id_type},distance:int,end:int>>")
    blocks = item_blocks(benchmark, item_id, item_text, block_chars)
    return reduce(F.concat, (_block_matches(text, block, id_type, edit_rate) for block in blocks), empty)
