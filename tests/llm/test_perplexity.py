"""Perplexity of invented texts against the model's formula."""

import math
import random
from collections import Counter, defaultdict

import pytest

from vintage.llm import perplexity


def by_formula(trained, text, discounts):
    """Perplexity of a text outside the model, from plain dictionaries."""
    pairs = Counter(p for t in trained for p in zip(["", *t.split()], t.split()))
    total, taken, follows = defaultdict(int), defaultdict(float), Counter(last for _, last in pairs)
    for (first, _), n in pairs.items():
        total[first] += n
        taken[first] += discounts[min(n, 3)]
    mass = sum(follows.values()) + 0.5 * (len(follows) + 1)
    log_p = 0.0
    for first, last in zip(["", *text.split()], text.split()):
        n, known = pairs[first, last], total[first]
        weight = taken[first] / known if known else 1.0
        log_p += math.log((n - discounts[min(n, 3)]) / (known or 1) + weight * (follows[last] + 0.5) / mass)
    return math.exp(-log_p / len(text.split()))


@pytest.mark.parametrize("frequent", [0, 50, 250_000])
def test_matches_formula_over_a_large_vocabulary(spark, monkeypatch, frequent):
    monkeypatch.setattr(perplexity, "FREQUENT", frequent)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(20_000)]
    trained = [" ".join(words[i:i + 100]) for i in range(0, 20_000, 100)]
    trained += [" ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(80)) for _ in range(60)]
    others = ["w19990 w19991 w19992", "w19990 w3 w19992", "unseen words only", "w1", "w1 w2 unseen w1 w2", " "]
    rows = [(i, t, True) for i, t in enumerate(trained)] + [(1000 + i, t, False) for i, t in enumerate(others)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, own boolean").selectExpr(
        "doc_id", "own", "cast(text as binary) as bytes")
    counts = perplexity.pair_counts(texts.where("own"))
    discounts = perplexity.discounts_of(counts)
    got = {r.doc_id: r.perplexity for r in perplexity.perplexities(texts, counts).collect()}
    assert len(got) == len(rows) - 1
    for i, text in enumerate(others[:-1]):
        assert got[1000 + i] == pytest.approx(by_formula(trained, text, discounts), rel=1e-4)
    assert got[1000] < got[1001] < got[1002]  # rare words are known, and their order counts


def test_tables_without_trusted_texts(spark):
    docs = spark.createDataFrame([(1, "a b", "en"), (None, None, None)], "doc_id bigint, text string, lang string")
    ids = docs.select("doc_id").limit(0)
    assert [r.kept for r in perplexity.perplexity_verdicts(docs, ids).collect()] == [False, False]
    assert perplexity.perplexity_verdicts(docs.limit(0), ids).count() == 0
