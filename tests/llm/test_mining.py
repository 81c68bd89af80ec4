"""Phrases, periodic runs and fingerprint groups against brute force on made-up rows."""

import random
import re
from collections import Counter

import pytest
import xxhash

from ordermill.llm.jobs import repetition_report
from ordermill.llm.phrases import collocations, frequent_phrases
from ordermill.llm.repetitions import periodic_runs
from ordermill.llm.simhash import fingerprint_groups

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n long, words string, runs string"


def _docs(spark, texts, languages=None):
    """Documents with columns whose names clash with those that the operators use."""
    languages = languages or ["en"] * len(texts)
    return spark.createDataFrame([(i, text, lang, "made up", 1, 1, "x", "y") for i, (text, lang) in enumerate(zip(texts, languages))], DOCS)


def _made_up_prose(seed, texts, words=8):
    draw = random.Random(seed)
    vocabulary = ["Über", "the", "a", "x" * 9, "Ab1", "ok", "ß", "\x1c"] + [f"w{i}" for i in range(words)]
    gaps = [" "] * 12 + [", ", ".", "\n", "\t", "  ", ";x "]
    return ["".join(draw.choice(vocabulary) + draw.choice(gaps) for _ in range(draw.randrange(60))) for _ in range(texts)]


def _phrase_counts(rows, longest):
    lower, counts, total = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return counts, total


@pytest.mark.parametrize("bits", [64, 6])
def test_frequent_phrases_are_counted_exactly_even_when_fingerprints_clash(spark, bits):
    texts = _made_up_prose(1, 300) + [None, "", " , "]
    languages = [random.Random(i).choice(["en", "de", None]) for i in range(len(texts))]
    counts, total = _phrase_counts(zip(texts, languages), 4)
    expected = {(lang, " ".join(words), n) for lang, own in counts.items() for words, n in own.items() if n >= 5}
    got = frequent_phrases(_docs(spark, texts, languages), longest=4, least=5, bits=bits).collect()
    assert {(r["lang"], r["phrase"], r["n"]) for r in got if r["width"]} == expected
    assert {r["lang"]: r["n"] for r in got if not r["width"]} == dict(total)


def test_collocations_equal_brute_force(spark):
    texts = _made_up_prose(2, 300, words=3) + ["always together. " * 9] * 2
    counts, total = _phrase_counts([(text, "en") for text in texts], 5)
    counts, n = counts["en"], total["en"]
    chosen = {words: a for words, a in counts.items() if a >= 8 and len(words) > 1}
    inside = {words[i : i + k] for words, a in chosen.items() for k in range(2, len(words)) for i in range(len(words) - k + 1)
              if chosen[words[i : i + k]] == a}
    rows = []
    for words, a in chosen.items():
        if words not in inside:
            score, _, l, r = min((1000 * a * n // (counts[words[:k]] * counts[words[k:]]), k, counts[words[:k]], counts[words[k:]])
                                 for k in range(1, len(words)))
            rows.append((" ".join(words), a, l, r, n, score))
    rows.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
    got = collocations(_docs(spark, texts), least=8, top=50).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [("en", i + 1, *row) for i, row in enumerate(rows[:50])]


def _brute_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start >= max(period, least - period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def _repetitive(draw, depth):
    if not depth:
        return [draw.choice("abc") for _ in range(draw.randint(1, 9))]
    words = sum((_repetitive(draw, depth - 1) for _ in range(draw.randint(1, 3))), []) * draw.choice([1, 1, 2, 5])
    return words[: max(1, len(words) - draw.randrange(3))]


def test_periodic_runs_equal_brute_force(spark):
    draw = random.Random(3)
    texts = [_repetitive(draw, draw.randrange(5))[:600] for _ in range(150)]
    texts += [["a"] * 500, [str(i) for i in range(90)] * 4, list("abc" * 20 + "a" + "abc" * 20), []]
    rows = periodic_runs(_docs(spark, ["\n ".join(words) for words in texts] + [None])).orderBy("doc_id").collect()
    assert [r["n_words"] for r in rows] == [*map(len, texts), 0]
    for row, words in zip(rows, [*texts, []]):
        runs = _brute_runs(words)
        assert [tuple(run) for run in row["runs"]] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(word for i, word in enumerate(words) if i not in gone)


def test_repetition_report_names_the_longest_run(spark):
    first, second = repetition_report(_docs(spark, ["x " + "a b " * 8 + "y " + "c d " * 8, "none"])).orderBy("doc_id").collect()
    assert tuple(first[:6]) == (0, 2, 1, 16, 2, 8000)
    assert tuple(second[:6]) == (1, 0, None, None, None, None)
    assert second["runs_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def _fingerprint(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall("[^ \t-\r]+", (text or "").translate(lower))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    votes = Counter(bit for s in shingles for bit in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> bit & 1)
    return sum(1 << bit for bit, n in votes.items() if 2 * n > len(shingles))


@pytest.mark.parametrize("large", [1000, 2])
def test_fingerprint_groups_equal_brute_force(spark, large):
    draw = random.Random(4)
    base = [[f"word{draw.randrange(9999)}" for _ in range(400)] for _ in range(12)]
    texts = [None, "", "Two words", "two  WORDS", "one"]
    for words in base:
        for _ in range(12):
            copy = list(words)
            copy[draw.randrange(400)] = "changed"
            texts.append(" ".join(copy))
    prints = [_fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = fingerprint_groups(_docs(spark, texts), large=large).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))]
    assert 13 < len(set(group)) < len(texts) - 20


def test_empty_tables_give_empty_results(spark):
    none = _docs(spark, [])
    for result in (collocations(none), periodic_runs(none), fingerprint_groups(none)):
        assert result.count() == 0
