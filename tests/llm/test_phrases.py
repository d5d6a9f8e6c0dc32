"""Collocations against plain counting of every phrase."""

import collections
import random
import re

import pytest

from cardlake.llm import phrases


def expected(docs, min_count, top):
    counts, sizes = collections.Counter(), collections.Counter()
    for lang, text in docs:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(4, len(words) - i) + 1):
                    counts[lang, tuple(words[i : i + k])] += 1
    found = {p: n for p, n in counts.items() if len(p[1]) > 1 and n >= min_count}
    rows = collections.defaultdict(list)
    for (lang, p), a in found.items():
        around = [
            n
            for (other, q), n in found.items()
            if other == lang and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        ]
        if any(100 * n >= 80 * a for n in around):
            continue
        cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        rows[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return [
        (lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
        for lang, own in rows.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(own)[:top], 1)
    ]


@pytest.mark.parametrize(("chunk", "top"), [(8_000_000, 10_000), (100, 7)])
def test_collocations_equal_plain_counts(spark, monkeypatch, chunk, top):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
    # Some words have codes and others not, even short ones.
    monkeypatch.setattr(phrases, "CODES", ["do", "a!", "re", "cc"])
    rng = random.Random(4)
    line = "Permission is hereby GRANTED to any person who reads this line"
    docs = [(None, None), ("en", ""), ("en", " .,\n"), ("de", "Ein Wort"), (None, "a b c a b c a b c a b c")]
    for i in range(120):
        text = "".join(rng.choice(["a", "B", "c", "é", "\x1f ", "do", "re"]) + rng.choice("         \t.,\n\r;") for _ in range(rng.randint(1, 60)))
        docs.append((rng.choice(["en", "de", None]), text + (f"\n{line}." if i % 4 == 0 else "")))
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "lang string, text string, n int, words int")
    rows = phrases.collocations(table, min_count=5, top=top).collect()
    assert sorted(tuple(r)[:8] for r in rows) == sorted(expected(docs, 5, top))
    if top > 100:
        own = [r.passage for r in rows if r.phrase == "hereby granted to any"]
        assert own and all(p == line.lower() for p in own)


def test_a_long_passage_is_put_together(spark):
    passage = " ".join(f"word{i}" for i in range(3000))
    table = spark.createDataFrame([("en", passage)] * 6, "lang string, text string")
    rows = phrases.collocations(table, min_count=5).collect()
    assert len(rows) == 2000 and {r.passage for r in rows} == {passage}


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
