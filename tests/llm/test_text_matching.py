"""Operators that match word sequences, against brute force over small made-up texts."""

import random
import re
import string

import pytest

from ordermill.llm import near_duplicates as groups
from ordermill.llm.decontamination import contamination
from ordermill.llm.licenses import NOTICES, license_scan
from ordermill.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, words string, label string"  # the last two clash with names used inside
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def docs(spark, texts):
    return spark.createDataFrame([(i, text, "x", "y") for i, text in texts], SCHEMA)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_contamination_equals_brute_force(spark):
    random.seed(1)
    line = lambda n: " ".join(random.choice("abcdefgh") for _ in range(n))
    items = [("i1", line(20)), ("i2", line(13)), ("i3", "Two, WORDS"), ("i4", "Élan"), ("i5", ""), ("i6", None), (None, "no id"),
             ("i7", "a " * 20)]
    texts = [(1, f"start {items[0][1]} end"), (2, items[0][1][8:]), (3, items[1][1].upper() + " two--words"), (4, "two words"),
             (5, None), (6, ""), (7, "élan Élan"), (8, "a " * 50), (8, "a " * 50), (None, "no id"), (9, line(3000))]
    windows = {}
    for item, text in items:
        split = words(text)
        for at in range(max(1, len(split) - 12) if split else 0):
            windows.setdefault(tuple(split[at : at + 13]), set()).add(item)
    expected = []
    for i, text in texts:
        split, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for at in range(len(split) - len(window) + 1):
                if tuple(split[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= owners - {None}
        expected.append((i, len(split), len(hit), sorted(found)))
    got = contamination(docs(spark, texts), spark.createDataFrame(items, "item_id string, text string")).collect()
    order = lambda row: (str(row[0]), row[1:])
    assert sorted(((r.row_key.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=order) == sorted(expected, key=order)


@pytest.mark.parametrize("block", [1000, 40])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    """A chain of near copies larger than a block, unrelated texts, and odd rows."""
    monkeypatch.setattr(groups, "BLOCK", block)
    monkeypatch.setattr(groups, "DELEGATES", 5)
    random.seed(3)
    texts = [(5000, None), (5001, ""), (5002, "one"), (5003, "ONE"), (5002, "one")]
    for i in range(150):
        copy = [f"w{k}" for k in range(100)]
        for _ in range(random.randrange(8)):
            copy[random.randrange(100)] = f"x{random.randrange(50)}"
        texts.append((i, " ".join(copy)))
    texts += [(1000 + i, " ".join(f"y{random.randrange(40)}" for _ in range(30))) for i in range(20)]
    sets = {}
    for i, text in texts:
        split = (text or "").lower().split()
        sets[i] = set(zip(split, split[1:])) or set(split)
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_duplicates(docs(spark, texts), 2).collect()
    assert {r.row_key.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(got) == len(texts)


def test_license_phrases_and_notices(spark):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files")
    texts = [(1, "The MIT license, or the Apache-License; mit LICENSE"), (2, "x y " + notice.replace("free of charge", "free and without charge")),
             (3, "permission granted to a person"), (4, None), (5, ""), (6, "mit mit license"), (6, "mit mit license")]
    got = {r.row_key.doc_id: (r.n_words, r.starts, r.phrase_labels, r.labels) for r in license_scan(docs(spark, texts)).collect()}
    assert got == {1: (9, [1, 5, 7], ["apache", "mit"], ["apache", "mit"]), 2: (23, [], [], ["mit"]), 3: (5, [], [], []),
                   4: (0, [], [], []), 5: (0, [], [], []), 6: (3, [1], ["mit"], ["mit"])}


def test_each_notice_has_its_own_label_only(spark):
    notices = [(i, f"Some words before. {text}, and more after.") for i, text in enumerate(NOTICES)]
    got = {r.row_key.doc_id: set(r.labels) - set(r.phrase_labels) for r in license_scan(docs(spark, notices)).collect()}
    phrase = {"apache", "gpl"}  # these notices hold the phrase that names the license too
    assert got == {i: {label} - phrase for i, (label, _) in enumerate(NOTICES.values())}


def test_empty_tables(spark):
    none = docs(spark, [])
    assert near_duplicates(none).count() == license_scan(none).count() == 0
    assert contamination(none, spark.createDataFrame([], "item_id string, text string")).count() == 0
