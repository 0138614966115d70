"""Fill-in-the-middle examples against plain slicing, and back."""

import hashlib
import random

import numpy as np
import pytest

from vintage.llm import infilling


def by_slicing(text, key):
    h = [int(hashlib.sha256(f"1:{key}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_slicing_and_give_the_text_back(spark):
    rng = random.Random(4)
    texts = [None, "", "a", "é", "<P>", "x<S", "<", "P>x", "a <M> b", "𝄞é\n" * 30_000, "plain words " * 12_000]
    texts += ["".join(rng.choices("abc é𝄞<>PSM\n", k=rng.randint(1, 60))) for _ in range(400)]
    rows = [*enumerate(texts), (None, "no key"), (3, "é"), (3, "é")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    made = docs.select("doc_id", "text", infilling.infill_examples("text", "doc_id").alias("e")).select("*", "e.*")
    found = made.withColumn("back", infilling.restored_text("form", "output")).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        key = "" if r.doc_id is None else r.doc_id
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_slicing(r.text or "", key)
        assert r.back == (r.text or "")


@pytest.mark.parametrize("share", [0.01, 0.5, 0.999])
def test_every_container_selects_the_kth_place(share):
    is_place = np.random.default_rng(2).random(infilling.BLOCK) < share
    places = infilling.container(is_place)
    kind = {0.01: infilling.Places, 0.5: infilling.Bitmap, 0.999: infilling.Runs}[share]
    assert isinstance(places, kind)
    assert [places.select(k) for k in range(int(is_place.sum()))] == np.flatnonzero(is_place).tolist()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert docs.select(infilling.infill_examples("text", "doc_id")).count() == 0
