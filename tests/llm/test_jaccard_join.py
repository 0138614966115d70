"""The similarity join against a comparison of all pairs."""

import random
import re

from vintage.llm.jaccard_join import region_members, similar_documents


def by_all_pairs(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while component[x] != x:
            x = component[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if 100 * len(sets[a] & sets[b]) >= 80 * max(1, len(sets[a] | sets[b])):
                x, y = sorted((root(a), root(b)))
                component[y] = x
    return {doc_id: (len(sets[doc_id]), root(doc_id)) for doc_id in ids}


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]  # invented words
    common_line = " ".join(rng.choices(vocabulary, k=14))
    rows = [(0, None), (1, " \n "), (2, "one"), (3, "ONE"), (4, "one two"), (5, "a b c d e f")]
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice((20, 60, 150)))
        for _ in range(rng.choice((1, 2, 15))):
            words = list(base)
            for _ in range(rng.choice((0, 0, 1, 2, 3))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            if rng.random() < 0.2:
                words = words[:int(len(words) * rng.uniform(0.7, 1))]
            text = " ".join(words)
            rows.append((len(rows), f"{common_line}\n{text}" if family % 3 == 0 else text))
    # A chain: each text overlaps the next, the first and last share little.
    chain = rng.choices(vocabulary, k=160)
    rows += [(500 + i, " ".join(chain[6 * i:6 * i + 100])) for i in range(10)]
    for doc_id in range(600, 640):
        rows.append((doc_id, common_line + " " + " ".join(rng.choices(vocabulary, k=30))))
    rng.shuffle(rows)
    got = similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_all_pairs(rows)
    assert len(got) == len(rows)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_regions_find_their_first_pivot_in_one_shuffle(spark):
    described = spark.createDataFrame([(1, 9, [7, 8]), (2, 9, [8, 7]), (3, 5, [7]), (3, 5, [7]), (4, 6, [6])],
                                      "node bigint, n_shingles bigint, firsts array<bigint>")
    members = region_members(described)
    found = {(r.region, r.node, r.left, r.pivot.node) for r in members.collect()}
    assert found == {(7, 1, 9, 1), (7, 2, 8, 1), (7, 3, 5, 1), (8, 1, 8, 2), (8, 2, 9, 2)}
    assert members.count() == 5
    plan = members._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("Exchange hashpartitioning(region") == 1
