"""Quality rules as a short-circuit cascade ordered by rejection per cost.

A document is kept when no rule rejects it, so the order of the rules never
changes the verdict, only the time to reach it.  ``plan_cascade`` measures on
a sample how long each rule takes and how many documents it rejects;
``quality_verdicts`` then runs the rule with the most rejections per second
first and stops at the first rejection.

Odd rows: a null or empty text has no words and fails the base rule, as does
every text below ``MIN_WORDS``.  Repeated rows get equal verdicts.
"""

from __future__ import annotations

import string
import time
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.llm.words import code_points, utf8_texts

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_ROWS = 500

VERDICT_TYPE = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean"
)


class Document(NamedTuple):
    """What the rules look at: the words, the same joined, and the base counts."""

    words: list[bytes]
    joined: bytes
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_lines: int


def _share(joined: bytes, wanted: bytes) -> float:
    return (len(joined) - len(joined.translate(None, wanted))) / max(1, len(joined))


def too_many_symbols(doc: Document) -> bool:
    """More than one markup or currency symbol per ten words."""
    return doc.n_symbols > 0.1 * len(doc.words)


def shouting(doc: Document) -> bool:
    """Over 30 % of the bytes are capitals."""
    return _share(doc.joined, string.ascii_uppercase.encode()) > 0.3


def repeated_lines(doc: Document) -> bool:
    """Over 40 % of the lines with words repeat an earlier line."""
    return doc.n_dup_lines > 0.4 * doc.n_lines


def odd_word_length(doc: Document) -> bool:
    """The mean word is shorter than 2.5 or longer than 15 characters."""
    return not 2.5 <= doc.word_chars / max(1, len(doc.words)) <= 15


def one_word_dominates(doc: Document) -> bool:
    """One word makes up over 30 % of the text."""
    return Counter(doc.words).most_common(1)[0][1] > 0.3 * len(doc.words) if doc.words else True


def few_different_words(doc: Document) -> bool:
    """A text of 200 words or more uses fewer different words than the square root of its length."""
    return len(doc.words) >= 200 and len(set(doc.words)) < len(doc.words) ** 0.5


RULES: tuple[Callable[[Document], bool], ...] = (
    too_many_symbols, shouting, repeated_lines, odd_word_length, one_word_dominates, few_different_words,
)


def repeated_window_words(words: Sequence[bytes], width: int = 3) -> int:
    """Words inside a window of ``width`` words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    repeated = np.fromiter((seen[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i:i + len(windows)] |= repeated
    return int(covered.sum())


def read_document(text: bytes) -> Document:
    """Split a text and count what several rules share."""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols = len(joined) - len(joined.translate(None, b"#*$%&|<>"))
    return Document(words, joined, code_points(joined), symbols, len(lines) - len(set(lines)), len(lines))


def plan_cascade(docs: DataFrame, text: str = "text", rules=RULES, sample_rows: int = SAMPLE_ROWS) -> list:
    """Order ``rules`` by rejections per second on at most ``sample_rows`` rows.

    The sample only sets the order; every rule still guards every document.
    """
    rows = docs.select(F.col(text).cast("binary").alias("text")).where(F.length(text) < 100_000).limit(sample_rows)
    sample = [read_document(bytes(r.text)) for r in rows.collect()]
    gain = {}
    for rule in rules:
        start = time.perf_counter()
        rejected = sum(map(rule, sample))
        gain[rule] = (rejected + 0.5) / (time.perf_counter() - start + 1e-6)
    return sorted(rules, key=gain.get, reverse=True)


def quality_verdicts(text: Column | str, cascade: Sequence[Callable[[Document], bool]] = RULES) -> Column:
    """A struct column (``VERDICT_TYPE``) with the base counts and the verdict of each text."""
    cascade = list(cascade)

    @F.arrow_udf(VERDICT_TYPE)
    def verdicts(texts: pa.Array) -> pa.Array:
        rows = []
        for raw in utf8_texts(texts):
            doc = read_document(raw)
            n = len(doc.words)
            repeats = repeated_window_words(doc.words)
            failed = n < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n
            kept = not failed and not any(rule(doc) for rule in cascade)
            rows.append((n, doc.word_chars, doc.n_symbols, doc.n_dup_lines, repeats, failed, kept))
        columns = list(zip(*rows, strict=True)) or [()] * 7
        names = [field.split()[0] for field in VERDICT_TYPE.split(", ")]
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return verdicts(text)
