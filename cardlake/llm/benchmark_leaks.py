"""Benchmark passages that occur in documents, exactly or with small edits.

An item of n characters may differ in up to n / 20 places; a short one must occur
unchanged, as whole words. Cut into one piece more than that, at least one piece
must occur unchanged. An Aho-Corasick
automaton finds all pieces in one pass over a text; around each hit, Myers'
bit-parallel algorithm works out the true edit distance.

Benchmark items go to the tasks in blocks of bounded size, one scan of the
documents per block. Each block's matches are stored before the next block is
collected, so the driver holds one block at a time, however large the benchmark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.text import pack, read_table
from cardlake.session import work_path

CHARS_PER_EDIT = 20
EXACT_CHARS = 40  # with an edit, a shorter item could be another sentence
BLOCK_CHARS = 2_000_000


def plain(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def error_budget(item: str) -> int:
    """Number of places in which a text may differ from the item."""
    return len(item) // CHARS_PER_EDIT if len(item) >= EXACT_CHARS else 0


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across either end of text[start:end]."""
    return not any(0 < i < len(text) and text[i - 1].isalnum() and text[i].isalnum() for i in (start, end))


def pieces(item: str) -> list[tuple[int, str]]:
    """The item cut into error budget + 1 pieces of near-equal length, with their offsets."""
    n = error_budget(item) + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def edit_distance(item: str, text: str) -> int:
    """Least edit distance between the item and any substring of the text (Myers, 1999)."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = distance
    for c in text:
        match = places.get(c, 0) | down
        diagonal = (((match & up) + up) ^ up) | match
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up = right_up << 1 & full
        up = (right_down << 1 | ~(diagonal | right_up)) & full
        down = right_up & diagonal
        best = min(best, distance)
    return best


class Matcher:
    """Finds a block of benchmark items in texts."""

    def __init__(self, items: list[str]):
        self.items = items
        self.automaton = ahocorasick.Automaton()
        found: dict[str, list[tuple[int, int]]] = {}
        for k, item in enumerate(items):
            for offset, piece in pieces(item):
                found.setdefault(piece, []).append((k, offset))
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """(item number, edit distance) of the items that the text holds."""
        text = plain(text)
        tried: dict[int, set[int]] = {}
        best: dict[int, int] = {}
        for end, (length, places) in self.automaton.iter(text):
            for k, offset in places:
                item = self.items[k]
                budget = error_budget(item)
                start = end + 1 - length - offset
                # Hits of one occurrence lie within a budget of each other: one look is enough.
                if best.get(k) == 0 or start in tried.setdefault(k, set()):
                    continue
                tried[k].add(start)
                if budget == 0:
                    if whole_words(text, start, end + 1):
                        best[k] = 0
                    continue
                window = text[max(0, start - budget) : start + len(item) + budget]
                distance = edit_distance(item, window)
                if distance <= budget:
                    best[k] = min(distance, best.get(k, distance))
        return sorted(best.items())


def blocks(benchmark: DataFrame) -> Iterator[DataFrame]:
    """Distinct item texts (``text``) with their ``ids``, in blocks of about BLOCK_CHARS characters."""
    text = F.array_join(F.filter(F.split(F.lower("text"), r"\s+"), lambda w: w != ""), " ")
    items = (
        benchmark.select("item_id", text.alias("text"))
        .where((F.col("text") != "") & F.col("item_id").isNotNull())
        .groupBy("text")
        .agg(F.sort_array(F.collect_set("item_id")).alias("ids"))
    )
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = math.ceil(chars / BLOCK_CHARS)
    for k in range(n):
        yield items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).orderBy("text")


def leaks(items: list[str], text: Column) -> Column:
    """Array of (item, distance) for the block's items found in a text."""

    @F.pandas_udf("array<struct<item:int,distance:int>>")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(items)
        for batch in texts:
            yield batch.map(lambda t: [{"item": k, "distance": d} for k, d in matcher.find(t)])

    return find(text)


def store_block(texts: DataFrame, items: DataFrame, path: str) -> None:
    """Adds ``key``, ``item_id`` and ``distance`` of one block's items in ``texts`` (``key``, ``text``) to a table."""
    block = [(item, r["ids"]) for r in items.collect() if (item := plain(r["text"]))]
    if not block:
        return
    ids = F.array(*[F.array(*map(F.lit, i)) for _, i in block])
    found = texts.select("key", F.explode(leaks([t for t, _ in block], F.col("text"))).alias("hit"))
    item_id = F.explode(F.get(ids, "hit.item").cast("array<bigint>")).alias("item_id")
    matches = found.select("key", item_id, "hit.distance")
    matches.write.mode("append").parquet(path)


def stored_matches(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``key``, ``item_id`` and ``distance`` of all items, stored in a new folder of the shared folder."""
    spark = texts.sparkSession
    path = work_path(spark, "benchmark_matches", fresh=True)
    none = texts.limit(0).select("key", F.lit(0).cast("bigint").alias("item_id"), F.lit(0).alias("distance"))
    none.write.parquet(path)
    for items in blocks(benchmark):
        store_block(texts, items, path)
    return spark.read.schema(none.schema).parquet(path)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``distance`` of every benchmark item in every document.

    Case and white space don't count. Null or empty texts match nothing, nor do items without an id;
    items with the same text are all listed.
    """
    texts = docs.select(F.col("doc_id").alias("key"), "text")
    return stored_matches(texts, benchmark).withColumnRenamed("key", "doc_id")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The input rows whose text holds no benchmark item."""
    key = F.sha2(F.col("text").cast("binary"), 256).alias("key")
    leaked = stored_matches(docs.select(key, "text"), benchmark).select("key").distinct()
    return docs.select(pack(docs).alias("row"), key).join(leaked, "key", "left_anti").select("row.*")


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edit distance."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
