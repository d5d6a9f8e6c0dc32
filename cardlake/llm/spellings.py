"""Spelling variants: rare words one letter away from a much more frequent one.

Two words that differ by one letter share their first half or their second half. So
the vocabulary is indexed twice, read from either end, and every word looks for its
half unchanged and then for the rest with one letter changed (``word_index``). The
index is split into many small ones: a word's own half says which of them can hold
its neighbours, so no word is compared with the whole vocabulary.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.text import read_table
from cardlake.llm.word_index import WordIndex
from cardlake.session import ensure_checkpoint_dir

MIN_LENGTH = 7
MIN_COUNT = 2
# A form must be this many times as frequent as its variant.
LEAD = 10
# Words of one index on average. Each is in two, and looks into up to four.
INDEX_WORDS = 20_000

LETTERS = r"[A-Za-zÀ-ÿ]"


def document_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id`` and ``word`` for every run of ``min_length`` letters or more, A-Z in lower case; none for null."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _nearest(group: pd.DataFrame) -> pd.DataFrame:
    """For each word asked for in one part of the index: its near words there, and the most frequent of them."""
    held, asked = group[~group["asks"]], group[group["asks"]]
    if held.empty or asked.empty:
        return pd.DataFrame({"word": [], "n_near": [], "form_n": [], "form": []})
    backward = bool(group["backward"].iloc[0])
    turn = (lambda w: w[::-1]) if backward else (lambda w: w)
    words, targets = asked["word"].tolist(), held["word"].tolist()
    length = np.fromiter(map(len, words), np.int64, len(words))
    first_half = length // 2
    exact = length - first_half if backward else first_half
    query, target = WordIndex.build([turn(w) for w in targets]).one_edit_away([turn(w) for w in words], exact)
    if backward:
        # Words that share the first half too are found by reading forward.
        new = [not targets[t].startswith(words[q][: first_half[q]]) for q, t in zip(query, target, strict=True)]
        query, target = query[new], target[new]
    n = held["n"].to_numpy()
    place = np.empty(len(targets), np.int64)
    place[sorted(range(len(targets)), key=targets.__getitem__)] = np.arange(len(targets))
    order = np.lexsort((place[target], -n[target], query))
    query, target = query[order], target[order]
    query, first, near = np.unique(query, return_index=True, return_counts=True)
    best = target[first]
    return pd.DataFrame(
        {"word": [words[q] for q in query], "n_near": near, "form_n": n[best], "form": [targets[t] for t in best]}
    )


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and its most frequent near word (``form``, ``form_n``; ties to the first in order).

    ``vocabulary`` has distinct words of two letters or more and their counts ``n``.
    Words without a near word have no row.
    """
    parts = max(1, -(-vocabulary.count() // INDEX_WORDS))

    def part(letters: Column) -> Column:
        return F.pmod(F.xxhash64("backward", F.substring("read", F.lit(1), letters)), F.lit(parts)).cast("int")

    # A near word's length differs by one at most, so half of it, rounded down, is one of two lengths.
    half = F.floor(F.length("word") / 2).cast("int")
    ways = F.array(
        F.struct(F.lit(False).alias("backward"), F.col("word").alias("read")),
        F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("read")),
    )
    both = vocabulary.select("word", "n", F.inline(ways))
    held = both.select("word", "n", "backward", F.lit(False).alias("asks"), part(F.floor((F.length("word") - 1) / 2).cast("int")).alias("part"))
    asks = both.select(
        "word", "n", "backward", F.lit(True).alias("asks"), F.explode(F.array_distinct(F.array(part(half), part(half - 1)))).alias("part")
    )
    found = held.unionByName(asks).groupBy("backward", "part").applyInPandas(
        _nearest, "word string, n_near bigint, form_n bigint, form string"
    )
    best = F.struct((-F.col("form_n")).alias("less"), "form")
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(best).alias("best"))
        .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    )


def spelling_groups(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, lead: int = LEAD) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word of ``words`` (column ``word``).

    Counts words of ``min_length`` letters or more that occur ``min_count`` times or
    more. A word's form is its most frequent near word if that is at least ``lead``
    times as frequent, else null. Forms are followed to the last one, the root.
    Null words don't count; without words the result is empty.
    """
    if lead < 2:
        raise ValueError("lead must be 2 or more")
    ensure_checkpoint_dir(words.sparkSession)
    counts = words.where(F.length("word") >= max(2, min_length)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = counts.where(F.col("n") >= min_count).checkpoint()
    has_form = F.col("form_n") >= F.col("n") * lead
    rows = (
        vocabulary.join(near_words(vocabulary), "word", "left")
        .select(
            "word",
            F.when(has_form, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(has_form, F.col("form_n")).alias("form_n"),
        )
        .checkpoint()
    )
    roots = rows.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    # Each step to a form multiplies the count, so chains are short; a round doubles the steps taken.
    most, steps, taken = vocabulary.agg(F.max("n")).first()[0] or 0, 0, 1
    while most >= lead * min_count:
        most, steps = most // lead, steps + 1
    while taken < steps:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        taken *= 2
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling groups of all documents."""
    return spelling_groups(document_words(read_table(spark, tables_dir, "documents")))
