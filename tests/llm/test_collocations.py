"""Phrases of small texts against a count of every phrase with plain dictionaries."""

import random
import re
from collections import Counter

import pytest

from vintage.llm import collocations


def by_hand(rows, min_count, most):
    n, f = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {p: a for p, a in f.items() if a >= min_count and len(p) > 2}
    absorbed = {(p[0], *p[i:j]) for p, a in often.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) - 1 and a >= f[(p[0], *p[i:j])]}
    found = []
    for (lang, *words), a in often.items():
        if (lang, *words) in absorbed:
            continue
        cuts = [(1000 * a * n[lang] // (f[(lang, *words[:k])] * f[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), f[(lang, *words[:k])], f[(lang, *words[k:])], n[lang]))
    result, ranks = [], Counter()
    for lang, score, a, phrase, left, right, total in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= most:
            result.append((lang, ranks[lang], phrase.decode(), -a, left, right, total, -score))
    return result


@pytest.mark.parametrize("chunk_bytes", [300, 1 << 25])
@pytest.mark.parametrize("bits", [8, 27])  # a full bitmap only means more phrases to count
def test_matches_a_full_count(spark, chunk_bytes, bits):
    rng = random.Random(11)
    words = ["the", "The", "of", "new", "york", "city", "É", "é", "a b", "$x", "of", "the"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " \r", "? "]
    rows = [("".join(w + rng.choice(ends) for w in rng.choices(words, k=rng.randint(0, 40))), rng.choice(["en", "fr", None]))
            for _ in range(150)]
    rows += [("new york city hall new york city hall", "en")] * 9 + [(None, "en"), ("", None), (" . ", "de"), ("x y " * 500, "es")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    best = collocations.collocations(docs, min_count=8, most=60, chunk_bytes=chunk_bytes, address_bits=bits)
    got = [tuple(r) for r in best.orderBy("lang", "rank").collect()]
    assert got == by_hand(rows, 8, 60)
    assert any(r[2].startswith("new york city hall") for r in got)


def test_large_products_stay_exact(spark):
    frequent = spark.createDataFrame([("en", "a b", 2, 10**13 - 1), ("en", "a", 1, 10**13), ("en", "b", 1, 10**13 - 1)],
                                     "lang string, phrase string, n_words int, a bigint")
    totals = spark.createDataFrame([("en", 3 * 10**15 + 1)], "lang string, n bigint")
    row = collocations.scored_phrases(frequent, totals).first()
    assert row.score == 1000 * (10**13 - 1) * (3 * 10**15 + 1) // (10**13 * (10**13 - 1))


def test_no_texts(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.collocations(docs).count() == 0
