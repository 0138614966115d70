"""The per-text parts of the operators against plain versions of the same rules."""

import random

from vintage.llm import benchmark_matches as bm
from vintage.llm import quality_rules, secrets, surrogates


def least_edits(item, text):
    """Edits between ``item`` and its nearest substring of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_distance_matches_the_full_table():
    rng = random.Random(5)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        found = bm.edit_distance_within(item, text, 4)
        least = least_edits(item, text)
        assert (found[0] if found else None) == (least if least <= 4 else None), (item, text)


def test_items_are_found_within_their_budget_only():
    rng = random.Random(6)
    for _ in range(100):
        item = "".join(rng.choices("abcdefgh ", k=60)).strip()
        copy = list(item)
        for place in rng.sample(range(len(copy)), rng.randint(0, 6)):
            copy[place] = rng.choice("xyz")
        text = "some words before " + "".join(copy) + " and after"
        found = bm.ItemSearch([item], 0.05).find(text)
        least = least_edits(item, text)
        assert [m.distance for m in found] == ([least] if least <= int(0.05 * len(item)) else [])


def test_repeated_windows_match_a_direct_count():
    rng = random.Random(7)
    for _ in range(200):
        words = rng.choices([b"a", b"b", b"c", b"d"], k=rng.randint(0, 25))
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality_rules.repeated_window_words(words) == len(covered)


def test_secrets_by_shape_and_through_constants():
    # Made-up credentials.
    text = 'é password = "hunter22"\npart = "q7Zx9Lm2"\ndb_pwd = part + "Kt4Vb8"\ncolor = "q7Zx9Lm2Kt4Vb8"\ntoken: abc\n'
    found = [(f.kind, text[f.start:f.end]) for f in secrets.find_secrets(text)]
    assert found == [("assign", 'password = "hunter22'), ("literal", 'part + "Kt4Vb8"')]
    assert secrets.find_secrets("") == []


def test_surrogates_keep_format_and_agree_between_mentions():
    key = b"key of this test"
    # Made-up people and numbers; the card number is the usual test number.
    text = "Mr John Doe, john.doe@mail.example, 4111 1111 1111 1111. DOE called; Doe left."
    new = {(kind, value): surrogates.surrogate(key, kind, value) for kind, value in surrogates.find_entities(text)}
    changed = surrogates.replace_entities(text, new)
    family = new["family", "doe"]
    assert family.upper() + " called; " + family.capitalize() + " left." in changed
    card = new["card", "4111111111111111"]
    assert card[0] == "4" and len(card) == 16 and surrogates._luhn_total(card) % 10 == 0
    assert " ".join(card[i:i + 4] for i in range(0, 16, 4)) in changed
    assert "john.doe@" not in changed
