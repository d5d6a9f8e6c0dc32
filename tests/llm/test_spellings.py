"""Spelling groups against a comparison of every word with every other."""

import collections
import random

import pytest

from cardlake.llm import spellings


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words, min_length, min_count, lead):
    counts = {w: n for w, n in collections.Counter(w for w in words if w).items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= lead * counts[w]:
            form[w] = best
    rows = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return rows


@pytest.mark.parametrize("part_words", [20_000, 30])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, part_words):
    monkeypatch.setattr(spellings, "INDEX_WORDS", part_words)
    rng = random.Random(2)
    words = [None, "", "a", "ab"]
    for n in (1, 2, 3, 9, 30, 200):
        for _ in range(25):
            words += ["".join(rng.choices("aaéb", k=rng.randint(4, 8)))] * n
    words += ["long" * 900] * 20 + ["long" * 900 + "x"] * 2
    rng.shuffle(words)
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    found = spellings.spelling_groups(rows, min_length=4, min_count=2, lead=3).collect()
    assert len(found) == len({r.word for r in found})
    assert {tuple(r) for r in found} == expected(words, 4, 2, 3)
    assert any(r.root not in (r.word, r.form) for r in found)


def test_words_are_whole_runs_of_letters(spark):
    docs = [(1, "Größere HÄUSER, größere-abc 1234567 naïveté×s"), (2, None), (3, ""), (4, "short")]
    rows = spellings.document_words(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert sorted(r.word for r in rows) == ["größere", "größere", "naïveté×s"]


def test_no_words_give_no_groups(spark):
    assert spellings.spelling_groups(spark.createDataFrame([], "word string")).collect() == []
