"""Removal of repeated byte strings against a direct search."""

import hashlib
import random

from vintage.llm.repeated_bytes import LENGTH, without_repeats


def by_search(rows):
    """The same result from a dictionary of all strings in document order."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            if data[i:i + LENGTH] in seen:
                removed[i:i + LENGTH] = b"\1" * LENGTH
            seen.add(data[i:i + LENGTH])
        runs = sum(r and not (i and removed[i - 1]) for i, r in enumerate(removed))
        kept = bytes(b for b, r in zip(data, removed, strict=True) if not r)
        result[doc_id] = (len(data), sum(removed), runs, hashlib.sha256(kept).hexdigest())
    return result


def test_matches_direct_search(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))  # invented words
    passages = [" ".join(word() for _ in range(n)) for n in (14, 25, 60, 200)]
    rows = [(0, None), (1, ""), (2, "x" * 99), (3, "x" * 350), (4, "ab cd " * 70)]
    for doc_id in range(5, 90):
        parts = []
        for _ in range(rng.randint(1, 5)):
            parts.append(rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(40)))
            if rng.random() < 0.3:
                parts.append("tik tok " * rng.randint(5, 40))
        text = " ".join(parts)
        if rng.random() < 0.3:
            cut = rng.randrange(len(text))
            text = text[:cut] + "#" + text[cut + 1:]
        rows.append((doc_id, text))
    rows += [(doc_id + 1000, text) for doc_id, text in rows[20:40]]
    rng.shuffle(rows)
    got = without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == by_search(rows)
    assert len(got) == len(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(None, "q" * 120), (7, "hello " * 40), (7, "hello " * 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert without_repeats(docs).count() == 3
    assert without_repeats(docs.limit(0)).count() == 0


def test_repeated_rows_keep_their_first_strings_and_texts_without_ids_their_own(spark):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))  # invented text
    shared, twice = letters(300), letters(400)
    rows = [(None, twice + letters(900) + twice), (None, letters(150)), (None, None),
            (7, shared), (7, shared), (7, letters(2000) + "!" + letters(90)), (8, letters(120) + shared), (8, letters(130))]
    got = without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    expected = [(doc_id, *by_search([(0, text)])[0]) for doc_id, text in rows]
    expected[6] = (8, *by_search([(0, shared), (1, rows[6][1])])[1])
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
