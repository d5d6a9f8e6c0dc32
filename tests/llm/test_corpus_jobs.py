"""Each corpus job against a plain version on small made-up tables with nulls, copies and odd columns."""

import collections
import hashlib
import random
import re

import pytest

from cardlake.llm import (
    benchmark_leaks,
    language,
    lines,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeated_bytes,
    token_counts,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: random prose, copies, near copies, a shared passage, nulls and empty texts."""
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(30)]
    base = prose(rng, 300).split()
    for edits in (0, 0, 1, 2, 3):
        words = base[:]
        for _ in range(edits):
            words[rng.randrange(len(words))] = "Zz"
        texts.append(" ".join(words))
    passage = prose(rng, 60)
    texts += [f"{prose(rng, 40)}\n{passage}\n{prose(rng, 9)}" for _ in range(6)]
    texts += [None, "", "  \n ", "ab " * 300, "one two"]
    return [(i, t, "en" if i % 3 else None, f"s{i % 7}" if i % 5 else None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # "row", "line" and "size" clash with names that the jobs use inside.
    kind = "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, line int, size int"
    return spark.createDataFrame([(*r, None, 1, 2, 3) for r in rows], kind)


def test_repeated_strings_are_removed_exactly(docs, rows):
    raw = {i: (t or "").encode() for i, t, *_ in rows}
    seen = collections.Counter(b[k : k + 200] for b in raw.values() for k in range(len(b) - 199))
    for doc_id, n_bytes, n_removed, _, digest in repeated_bytes.without_repeats(docs).collect():
        b = raw[doc_id]
        gone = {j for k in range(len(b) - 199) if seen[b[k : k + 200]] > 1 for j in range(k, k + 200)}
        kept = bytes(c for j, c in enumerate(b) if j not in gone)
        assert (n_bytes, n_removed, digest) == (len(b), len(gone), hashlib.sha256(kept).hexdigest())


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").replace("Z", "z"))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = group[b], group[a]
                group = {i: min(old, new) if g in (old, new) else g for i, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs, 85).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeat_words_and_verdicts(docs, rows):
    found = {r["row"]["doc_id"]: r for r in quality.judge(quality.with_counts(docs)).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = collections.Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(words), len(again))
        assert not (found[i]["base_failed"] and found[i]["kept"])


def test_mix_meets_its_targets(docs):
    taken, target = collections.Counter(), {}
    rows = mixing.training_order(docs).collect()
    assert [r["mix_position"] for r in rows] == sorted(r["mix_position"] for r in rows)
    for r in rows:
        taken[r["source"]] += r["mix_words"]
    for r in mixing.source_targets(docs.select("source", mixing.n_words(docs["text"]).alias("size"))).collect():
        target[r["source"]] = int(r["target"])
        assert r["target"] <= 2 * r["source_size"]
    assert {s: n for s, n in target.items() if n} == dict(taken)


def test_leaks_survive_small_edits(spark, docs):
    item = "which of these made up planets has the longest year and the shortest day of all"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id bigint, text string")
    leak = "Well: " + item.replace("planets", "plamets").upper() + " ??"
    more = spark.createDataFrame([(900, leak)], "doc_id bigint, text string")
    found = benchmark_leaks.benchmark_matches(docs.select("doc_id", "text").union(more), benchmark).collect()
    assert [tuple(r) for r in found] == [(900, 1, 1)]


def test_short_items_are_found_unchanged_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Who is Zed?"), (2, "art is long"), (3, "\u00a0")], "item_id bigint, text string")
    texts = ["Q: who  is zed? A: nobody", "who is zen?", "Part is long", "(Art is long)", "art is longer. Art is long", "\u00a0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = benchmark_leaks.benchmark_matches(docs, benchmark).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 0), (3, 2, 0), (4, 2, 0)]
    assert [r["doc_id"] for r in benchmark_leaks.without_leaks(docs, benchmark).collect()] == [1, 2, 5]


def test_items_of_many_blocks_do_not_pile_up_in_the_plan(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "BLOCK_CHARS", 100)
    items = [f"made up question {i} about the number {i * i}?" for i in range(12)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = spark.createDataFrame([*enumerate(items), (50, "no leak"), (51, None)], "doc_id bigint, text string")
    found, clean = benchmark_leaks.benchmark_matches(docs, benchmark), benchmark_leaks.without_leaks(docs, benchmark)
    assert not any("find(" in table._jdf.queryExecution().toString() for table in (found, clean))
    assert {tuple(r) for r in found.collect()} >= {(i, i, 0) for i in range(12)}
    assert sorted(r["doc_id"] for r in clean.collect()) == [50, 51]


def test_shared_lines_stay_in_one_document(spark):
    note = "this made up notice is on every site"
    rows = [(i, f"own text number {i} of this site\n{note}", f"s{i}") for i in range(9)] + [(9, None, None)]
    found = lines.clean_lines(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert [r["doc_id"] for r in found if r["text"] and note in r["text"]] == [0]
    assert len(found) == 10 and all(f"number {r['doc_id']} " in r["text"] for r in found if r["text"])


def test_short_shared_lines_go_and_blank_lines_stay(spark):
    rows = [(i, f"own text {i}\n\n All rights reserved.\nMenu", f"s{i}") for i in range(5)]
    rows += [(5 + i, f"own text {5 + i}\nOnly here", f"s{i}") for i in range(4)]
    found = lines.clean_lines(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    expected = {0: rows[0][1]} | {i: f"own text {i}\n" for i in range(1, 5)} | {i: t for i, t, _ in rows[5:]}
    assert {r["doc_id"]: r["text"] for r in found} == expected


def test_tokens_equal_the_best_split():
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2, "ba": -2.6, "bab": -9.0}

    def best(text):
        if not text:
            return 0.0, 0
        options = [(s + p, -(n + 1)) for k in range(1, len(text) + 1) if (p := pieces.get(text[:k])) is not None for s, n in [best(text[k:])]]
        score, n = max(options)
        return score, -n

    words = {"".join(random.Random(i).choices("ab", k=i % 9 + 1)).encode() for i in range(60)}
    counts = token_counts.TokenCounter(pieces).count(words)
    assert counts == {w: best("▁" + w.decode())[1] for w in words}


def test_personal_data_formats(spark):
    # Invented identifiers.
    text = "a@b.cd@e.fg x 4111 1111 1111 1111, +1 (132) 555-1352 and 10.0.0.256 or 10.0.0.25"
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")
    one, two = sorted(personal_data.personal_data(rows).collect())
    assert (one["n_email"], one["n_ip"], one["n_card"], one["n_phone"]) == (1, 1, 1, 1)
    assert one["spans"].startswith("email:0:6,card:14:33,phone:35:") and two["spans"] == ""


def test_each_kind_is_counted_wherever_it_stands(spark):
    # Made-up addresses and numbers.
    text = "10.0.0.1 then +1 555 010 0200 then 10.0.0.2 then 10.0.0.3 then a@example.org"
    found = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert (found["n_email"], found["n_ip"], found["n_card"], found["n_phone"]) == (1, 3, 0, 1)


def test_identifiers_like_the_seeds_of_their_pattern(spark):
    """Words after a trusted pattern count if they look like its seeds, however few digits they have."""
    # Invented identifiers and secrets.
    texts = [f"the host is 10.0.0.{n}" for n in range(10, 14)]
    texts += ["the host is 10.0.17", "the host is 7", "no host 10.0.17", f"the host{' ' * 200}is 10.0.17"]
    texts += [f"{'x' * 300} is 10.0.17", 'api_key = "a1b2c3d4e5"', "the token: unreadable"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data.personal_data(rows).collect()}
    assert [found[i] for i in range(4, 11)] == ["other:12:19", "", "", "other:211:218", "", "secret:11:21", ""]


def test_contexts_are_the_two_words_before():
    text = "one two three:X four  Y,Z five"
    spans = [(text.index(c), text.index(c) + 1) for c in "XYZ"]
    assert list(personal_data.contexts(text, spans)) == ["two three:", "three:X four", ","]
    assert list(personal_data.contexts("X", [(0, 1)])) == [""]


def test_copies_of_one_text_can_teach_a_language(spark):
    rows = [(lang, text) for lang, text in (("en", "the only text"), ("de", "der einzige Satz"), ("fr", "la seule phrase")) for _ in range(9000)]
    model = language.train(spark.createDataFrame(rows, "lang string, text string"))
    texts = spark.createDataFrame([("the only text",), ("der einzige Satz",), ("la seule phrase",)], "text string")
    assert [r.lang_pred for r in language.predict(texts, model).collect()] == ["en", "de", "fr"]


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(3)
    sounds = {"en": ["th", "er", "ing"], "de": ["sch", "ung", "ei"], "fr": ["eau", "oi", "ch"], "es": ["cion", "ado", "ue"]}

    def text(lang):
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(12))

    known = spark.createDataFrame([(text(x), x) for x in sounds for _ in range(40)], "text string, lang string")
    new = spark.createDataFrame([(text(x), x) for x in sounds for _ in range(10)] + [("12 !", "und"), (None, "und")], known.schema)
    assert all(r["row"]["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in language.predict(new, language.train(known)).collect())


PIECES = {"▁": -3.0, "a": -2.0, "▁a": -2.2}


def leak_free(docs):
    item = docs.sparkSession.createDataFrame([(1, "a made up question that is in none of these documents")], "item_id int, text string")
    return benchmark_leaks.without_leaks(docs, item)
