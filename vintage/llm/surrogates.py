"""Personal data replaced by consistent surrogates.

Detected entities (e-mail addresses, phone, card and social security numbers,
IP addresses and names) get replacements that depend on a secret key and on
the entity alone, so every mention in every document changes alike.  They keep
what a reader needs: script, letter case, punctuation, country code, card
issuer and check digit, and the gender of a given name.

Replacements stay distinct: the table of all distinct entities is checked, and
where two would share a replacement, or one would equal a real entity, all but
one draw again until none is left.

Odd rows: null and empty texts stay as they are; repeated rows and repeated or
null ids change alike, since replacements are joined by the text itself; all
other columns are kept.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Titles by gender, in English, German, French and Spanish.
TITLES = {
    "m": ("Mr", "Herr", "Monsieur", "Señor", "Don"),
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Doña"),
}
# Common given names by gender, for detection and as replacements.
GIVEN_NAMES = {
    "m": ("James", "Robert", "Michael", "David", "Thomas", "Peter", "Klaus", "Stefan", "Jürgen", "Pierre", "Michel",
          "François", "Carlos", "Miguel", "Javier", "Antonio"),
    "f": ("Mary", "Linda", "Susan", "Karen", "Laura", "Emily", "Sabine", "Ursula", "Heike", "Marie", "Nathalie",
          "Sylvie", "Carmen", "Lucía", "Isabel", "Teresa"),
}
_GENDER = {name.lower(): gender for gender, names in GIVEN_NAMES.items() for name in names}

NUMBERS = re.compile(
    r"(?P<email>[\w.+-]{1,64}@(?:[\w-]{1,63}\.)+[^\W\d_]{2,24})"
    r"|(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)"
    r"|(?<![\w-])(?P<ssn>\d{3}-\d\d-\d{4})(?![\w-])"
    r"|(?<![\w])(?P<card>[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?![\w])"
    r"|(?<![\w])(?P<phone>\+\d[\d ().-]{7,18}\d|\(\d{3}\)[ -]?\d{3}[ -]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w])")
_TITLE_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
_CAPITAL = r"[^\W\d_a-zà-öø-ÿ][^\W\d_]+"
_NAME = re.compile(
    rf"\b(?:(?P<title>{'|'.join(_TITLE_GENDER)})\b\.? (?P<a>{_CAPITAL})(?: (?P<b>{_CAPITAL}))?"
    rf"|(?P<given>{'|'.join(n for names in GIVEN_NAMES.values() for n in names)}) (?P<family>{_CAPITAL}))")
#: A document without any of these signs holds no entity.
SIGNS = rf"[@0-9]|\b(?:{'|'.join([*_TITLE_GENDER, *(n for names in GIVEN_NAMES.values() for n in names)])})\b"

# Alphabets of scripts, by first and last letter.
SCRIPTS = (("a", "z"), ("α", "ω"), ("а", "я"), ("א", "ת"), ("ا", "ي"), ("अ", "ह"), ("一", "龥"), ("가", "힣"))


def _names(text: str) -> list[tuple[str, str]]:
    found = []
    for m in _NAME.finditer(text):
        if m["given"]:
            found += [(f"given {_GENDER[m['given'].lower()]}", m["given"]), ("family", m["family"])]
        elif m["b"]:
            found += [(f"given {_TITLE_GENDER[m['title']]}", m["a"]), ("family", m["b"])]
        else:
            found.append(("family", m["a"]))
    return found


def canonical(kind: str, mention: str) -> str:
    """The entity that a mention stands for: its digits, or its letters in lower case."""
    return re.sub(r"\D", "", mention) if kind in ("card", "phone", "ssn") else mention.lower()


def find_entities(text: str) -> set[tuple[str, str]]:
    """Kinds and canonical forms of all entities of a text."""
    found = {(m.lastgroup, canonical(m.lastgroup, m[0])) for m in NUMBERS.finditer(text)}
    return found | {(kind, name.lower()) for kind, name in _names(text)}


def _draws(key: bytes, kind: str, value: str, attempt: int) -> Callable[[int], int]:
    """A keyed stream of numbers below a bound."""
    state, used = b"", 0

    def below(bound: int) -> int:
        nonlocal state, used
        if len(state) < 4:
            state += hmac.digest(key, f"{kind}\0{value}\0{attempt}\0{used}".encode(), hashlib.sha256)
            used += 1
        number, state = int.from_bytes(state[:4], "big"), state[4:]
        return number % bound

    return below


def _luhn_total(digits: str) -> int:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled)


def _like(char: str, below: Callable[[int], int]) -> str:
    """Another character of the same kind, script and case."""
    if char.isdigit():
        return chr(ord(char) - int(char) + below(10)) if char.isdecimal() else char
    if not char.isalpha():
        return char
    lower = char.lower()
    first, last = next((s for s in SCRIPTS if s[0] <= lower <= s[1]), SCRIPTS[0])
    new = chr(ord(first) + below(ord(last) - ord(first) + 1))
    return new.upper() if char != lower else new


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of a canonical entity, itself in canonical form."""
    below = _draws(key, kind, value, attempt)
    if kind == "ip":
        return ".".join(str(1 + below(223)) for _ in range(4))
    if kind == "card":
        body = value[0] + "".join(str(below(10)) for _ in value[1:-1])
        valid = _luhn_total(value) % 10 == 0
        check = str(-_luhn_total(body + "0") % 10)
        return body + (check if valid else str((int(check) + 1 + below(9)) % 10))
    if kind == "phone":  # the first digits are the country or trunk
        return value[:1] + "".join(str(below(10)) for _ in value[1:])
    if kind == "email":
        name, _, domain = value.partition("@")
        host, _, top = domain.rpartition(".")
        place = _draws(key, "domain", host, 0)
        return "".join(_like(c, below) for c in name) + "@" + "".join(_like(c, place) for c in host) + "." + top
    if kind.startswith("given") and attempt < 3 and value < "ɐ":  # Latin script
        names = GIVEN_NAMES[kind[-1]]
        return names[below(len(names))].lower()
    return "".join(_like(c, below) for c in value)


def rendered(kind: str, mention: str, new: str) -> str:
    """Put a canonical replacement into the format of the mention."""
    if kind in ("card", "phone", "ssn"):
        digits = iter(new)
        return re.sub(r"\d", lambda _: next(digits), mention)
    if mention.isupper() and len(mention) > 1:
        return new.upper()
    return new[:1].upper() + new[1:] if mention[:1].isupper() else new


def replace_entities(text: str, new: dict[tuple[str, str], str]) -> str:
    """Put replacements in, also where a known name is mentioned again on its own."""
    names = {value: (kind, to) for (kind, value), to in new.items() if kind == "family" or kind.startswith("given")}

    def number(m: re.Match) -> str:
        to = new.get((m.lastgroup, canonical(m.lastgroup, m[0])))
        return rendered(m.lastgroup, m[0], to) if to else m[0]

    text = NUMBERS.sub(number, text)
    if names:
        def name(m: re.Match) -> str:
            kind, to = names.get(m[0].lower(), ("", ""))
            return rendered(kind, m[0], to) if to else m[0]

        text = re.sub(_CAPITAL, name, text)
    return text


def _found(texts: pa.Array) -> pa.Array:
    rows = [[{"kind": k, "value": v} for k, v in sorted(find_entities(t))] if t else [] for t in texts.to_pylist()]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))


def distinct_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """``new`` for each distinct (kind, value), no two alike within a kind and none a real entity.

    Each round is one pass over the entities; those that collide draw again.
    """
    @F.arrow_udf("string")
    def draw(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist(), strict=True)
        return pa.array([surrogate(key, *row) for row in rows], pa.string())

    real = entities.select("kind", F.col("value").alias("new"), F.lit(True).alias("is_real"))
    current = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = current.withColumn("new", draw("kind", "value", "attempt")).checkpoint()
        first = drawn.groupBy("kind", "new").agg(F.min("value").alias("first"))
        judged = drawn.join(first, ["kind", "new"]).join(real, ["kind", "new"], "left")
        again = (F.col("value") != F.col("first")) | F.col("is_real").isNotNull()
        judged = judged.select("kind", "value", "attempt", "new", again.alias("again")).checkpoint()
        if judged.where("again").isEmpty():
            return judged.select("kind", "value", "new")
        current = judged.select("kind", "value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the personal data of ``text`` replaced.

    Documents without any sign of an entity pass through; only the others are
    shuffled to meet their replacements.
    """
    found = F.arrow_udf(_found, "array<struct<kind:string,value:string>>")
    sign = F.coalesce(F.col(text).rlike(SIGNS), F.lit(False))
    quiet, noisy = docs.where(~sign), docs.where(sign)
    place = "text_hash_of_replacements"
    mentions = (noisy.select(F.xxhash64(text).alias(place), F.explode(found(text)).alias("entity"))
                .select(place, "entity.*").distinct().checkpoint())
    new = distinct_surrogates(mentions.select("kind", "value").distinct(), key)
    by_text = (mentions.join(new, ["kind", "value"]).groupBy(place)
               .agg(F.collect_list(F.struct("kind", "value", "new")).alias("replacements_of_text")))

    @F.arrow_udf("string")
    def replaced(texts: pa.Array, replacements: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), replacements.to_pylist(), strict=True)
        return pa.array([replace_entities(t, {(r["kind"], r["value"]): r["new"] for r in new}) if new else t
                         for t, new in rows], pa.string())

    joined = noisy.withColumn(place, F.xxhash64(text)).join(by_text, place, "left")
    changed = joined.withColumn(text, replaced(text, "replacements_of_text")).select(*docs.columns)
    return quiet.unionByName(changed)
