"""Removal of strings of 200 bytes or more that occur more than once in a corpus.

A byte goes if a 200-byte string over it starts anywhere else as well. Sorting all
suffixes would move every byte of the corpus many times. Instead, each text gives
one anchor for every 70 bytes or so (see ``byte_windows``), and only anchors are
compared:

1. Anchors whose gram occurs once are settled: none of their strings repeats.
2. If all occurrences of a gram have the same surroundings, all their strings repeat.
3. What is left lies at the ends of repeated passages. The different surroundings of
   such a gram are brought together and their strings counted one by one.

The result is exact, up to collisions of 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.byte_windows import LENGTH, anchors, window_hashes
from cardlake.llm.text import read_table
from cardlake.session import work_path

GROUP_ROWS = 10_000  # surroundings compared in one go
HOT_ROWS = 50_000  # grams with more occurrences have their strings counted by Spark instead


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per anchor of each text: ``key``, ``gram``, ``context``, ``first`` and ``count``."""
    for batch in batches:
        found = [anchors(as_bytes(t)) for t in batch["text"].to_pylist()]
        if found:
            keys = np.repeat(batch["key"].to_numpy(), [len(a.gram) for a in found])
            columns = [np.concatenate([getattr(a, name) for a in found]) for name in ("gram", "context", "first", "count")]
            arrays = [keys, columns[0].view(np.int64), columns[1].view(np.int64), columns[2], columns[3].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["key", "gram", "context", "first", "count"])


def repeated_anchors(keyed: DataFrame) -> DataFrame:
    """Anchors whose gram occurs more than once; ``mixed`` if with different surroundings, ``hot`` if very often."""
    found = keyed.mapInArrow(find_anchors, "key bigint, gram bigint, context bigint, first bigint, count int")
    grams = (
        found.groupBy("gram")
        .agg(F.count("*").alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
        .where(F.col("n") > 1)
        .select("gram", (F.col("low") != F.col("high")).alias("mixed"), (F.col("n") > HOT_ROWS).alias("hot"))
    )
    return found.join(grams, "gram")


def surroundings(packed: DataFrame, marks: DataFrame) -> DataFrame:
    """``context``, ``gram``, ``hot``, ``bytes`` and number of occurrences ``n`` of all different surroundings."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for raw, places in zip(batch["packed"], batch["places"], strict=True):
                text = unpack(raw)
                for p in places:
                    part = text[p["first"] : p["first"] + p["count"] + LENGTH - 1]
                    rows.append((p["context"], p["gram"], p["hot"], part))
            yield pd.DataFrame(rows, columns=["context", "gram", "hot", "bytes"])

    places = marks.where("mixed").groupBy("key").agg(
        F.collect_list(F.struct("context", "gram", "hot", "first", "count")).alias("places")
    )
    return (
        packed.join(places, "key")
        .select("packed", "places")
        .mapInPandas(cut, "context bigint, gram bigint, hot boolean, bytes binary")
        .groupBy("context")
        .agg(F.first("gram").alias("gram"), F.first("hot").alias("hot"), F.first("bytes").alias("bytes"), F.count("*").alias("n"))
    )


def runs(flags: np.ndarray) -> list[dict[str, int]]:
    """Runs of true values as (begin, end)."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return [{"begin": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def count_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """The repeated strings of each of a group's surroundings, as runs of their starts."""
    hashes = [window_hashes(np.frombuffer(b, np.uint8)) for b in rows["bytes"]]
    sizes = [len(h) for h in hashes]
    _, which, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    again = (counts[which] > 1) | np.repeat(rows["n"].to_numpy() > 1, sizes)
    parts = np.split(again, np.cumsum(sizes)[:-1])
    return pd.DataFrame({"context": rows["context"], "runs": [runs(p) for p in parts]})


def repeated_runs(around: DataFrame, groups: int) -> DataFrame:
    """``context`` and ``runs``, the starts of its strings that occur more than once."""
    kind = "array<struct<begin:int,end:int>>"

    @F.pandas_udf("array<bigint>")
    def strings(parts: pd.Series) -> pd.Series:
        return parts.map(lambda b: window_hashes(np.frombuffer(b, np.uint8)).view(np.int64))

    usual = (
        around.where(~F.col("hot"))
        .groupBy(F.pmod("gram", F.lit(groups)).alias("part"))
        .applyInPandas(count_strings, f"context bigint, runs {kind}")
    )
    each = around.where("hot").select("context", "n", F.posexplode(strings("bytes")).alias("begin", "string"))
    twice = each.groupBy("string").agg(F.sum("n").alias("times")).where(F.col("times") > 1)
    hot = (
        each.join(twice.select("string"), "string")
        .groupBy("context")
        .agg(F.collect_list(F.struct("begin", (F.col("begin") + 1).alias("end"))).cast(kind).alias("runs"))
    )
    return usual.unionByName(hot)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` for every row.

    Texts count as UTF-8 bytes, null as empty; strings end with their text. All
    occurrences of a repeated string go, the first one too. Strings are judged on
    the input. Rows that are equal are copies of each other.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    path = work_path(spark, "repeated_bytes", fresh=True)
    repeated_anchors(keyed).write.parquet(path)
    marks = spark.read.parquet(path)

    @F.pandas_udf("binary")
    def pack(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        squeeze = zstandard.ZstdCompressor(3).compress
        for batch in texts:
            yield batch.map(lambda t: squeeze((t or "").encode()))

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for texts, starts in batches:
            rows = []
            for raw, own in zip(texts, starts, strict=True):
                data = np.frombuffer(unpack(raw), np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                for run in own if own is not None else ():
                    depth[run["begin"]] += 1
                    depth[run["end"] + LENGTH - 1] -= 1
                gone = np.cumsum(depth[:-1]) > 0
                kept = hashlib.sha256(data[~gone].tobytes()).hexdigest()
                rows.append((len(data), int(gone.sum()), len(runs(gone)), kept))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    packed = keyed.select("doc_id", "key", pack("text").alias("packed"))
    groups = max(1, math.ceil(marks.where("mixed").count() / GROUP_ROWS))
    resolved = repeated_runs(surroundings(packed, marks), groups)
    whole = F.array(F.struct(F.lit(0).alias("begin"), F.col("count").alias("end")))
    shifted = F.transform(
        F.when(F.col("mixed"), F.col("runs")).otherwise(whole),
        lambda r: F.struct((r["begin"] + F.col("first")).alias("begin"), (r["end"] + F.col("first")).alias("end")),
    )
    starts = (
        marks.join(resolved, "context", "left")
        .select("key", shifted.alias("runs"))
        .where(F.size("runs") > 0)
        .groupBy("key")
        .agg(F.flatten(F.collect_list("runs")).alias("starts"))
    )
    return (
        packed.join(starts, "key", "left")
        .select("doc_id", remove("packed", "starts").alias("result"))
        .select("doc_id", "result.*")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings."""
    return without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
