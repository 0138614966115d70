"""Secret scanning that reads assignments.

Three patterns find secrets by shape.  Beyond them, ``named_literals`` lexes
source and configuration syntax (``name = "literal"``, ``name: literal``,
``"name": "literal"``) into name-literal pairs, follows constants
(``part = "..."`` then ``password = part + "..."``) in reading order, and a
literal counts as secret when its name is sensitive and the literal itself
looks generated.

Odd rows: a null or empty text has no findings; repeated rows give equal
findings; a name assigned twice keeps its latest value for later lines.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
BASE_KINDS = ("assign", "access", "hex")

# A statement: a name, an assignment sign, then literals and names joined by "+".
_TERM = r"""(?:"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|[A-Za-z0-9_./+-]+)"""
_STATEMENT = re.compile(
    rf"""(?<![\w.-])["']?([A-Za-z_][\w.-]{{0,99}})["']?[ \t]*(?::=|=>|[=:])[ \t]*({_TERM}(?:[ \t]*\+[ \t]*{_TERM})*)""",
    re.ASCII)
_TERMS = re.compile(_TERM)

# Name parts and how strongly each marks its value as secret.
NAME_WEIGHTS = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "token": 2, "apikey": 3, "credential": 3,
    "credentials": 3, "private": 2, "key": 1, "access": 1, "auth": 1, "signature": 1, "session": 1, "salt": 1,
}
MIN_SCORE = 5.0

FINDINGS_TYPE = "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"


class Finding(NamedTuple):
    """One secret: its kind and its place in the text, in code points."""

    start: int
    rank: int
    end: int
    kind: str


class NamedLiteral(NamedTuple):
    """A literal that reaches a name, directly or through constants."""

    name: str
    value: str
    start: int
    end: int


def named_literals(text: str) -> list[NamedLiteral]:
    """Name-literal pairs in reading order, with constants put in for names."""
    known: dict[str, str] = {}
    pairs = []
    for match in _STATEMENT.finditer(text):
        parts = []
        for term in _TERMS.findall(match[2]):
            quoted = term[0] in "\"'"
            parts.append(term[1:-1] if quoted else known.get(term, term))
        value = "".join(parts)
        known[match[1]] = value
        pairs.append(NamedLiteral(match[1], value, match.start(2), match.end(2)))
    return pairs


def name_weight(name: str) -> int:
    """How sensitive a name is: the weights of its parts, split at case changes and signs."""
    parts = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name).lower()
    words = re.split(r"[^a-z]+", parts)
    joined = {a + b for a, b in zip(words, words[1:], strict=False)}
    return sum(NAME_WEIGHTS.get(word, 0) for word in {*words, *joined})


def literal_score(name: str, value: str) -> float:
    """Sensitivity of the name plus the entropy of the value in bits per character."""
    weight = name_weight(name)
    if not weight or len(value) < 8 or re.search(r"\s", value):
        return 0.0
    entropy = -sum(c / len(value) * math.log2(c / len(value)) for c in Counter(value).values())
    mixed = any(map(str.isdigit, value)) and any(map(str.isalpha, value))
    return weight + entropy if mixed else 0.0


def find_secrets(text: str) -> list[Finding]:
    """All findings by start, then kind; ``literal`` findings never repeat a base span's value."""
    found = [Finding(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Finding(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text)]
    found += [Finding(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        base = sorted(found)
        for pair in named_literals(text):
            if literal_score(pair.name, pair.value) >= MIN_SCORE and not any(
                    b.start < pair.end and pair.start < b.end for b in base):
                found.append(Finding(pair.start, 3, pair.end, "literal"))
    return sorted(found)


def _listed(found: list[Finding]) -> str:
    return ",".join(f"{f.kind}:{f.start}:{f.end}" for f in found)


def secret_findings(text: Column | str) -> Column:
    """A struct column (``FINDINGS_TYPE``) of the findings in each text."""

    @F.arrow_udf(FINDINGS_TYPE)
    def findings(texts: pa.Array) -> pa.Array:
        counts: list[list[int]] = [[], [], []]
        digests, spans = [], []
        for value in texts:
            found = find_secrets(value.as_py() or "")
            base = [f for f in found if f.kind in BASE_KINDS]
            for rank, column in enumerate(counts):
                column.append(sum(f.rank == rank for f in base))
            digests.append(hashlib.sha256(_listed(base).encode()).hexdigest())
            spans.append(_listed(found))
        arrays = [*(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(spans, pa.string())]
        return pa.StructArray.from_arrays(arrays, [f.split()[0] for f in FINDINGS_TYPE.split(", ")])

    return findings(text)
