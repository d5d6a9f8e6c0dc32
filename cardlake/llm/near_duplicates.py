"""Near-duplicate documents by MinHash.

Documents are linked if their sets of word shingles are similar enough. Texts with
equal sets are one node from the start. Each node has 150 minima of universal
hashes, in 30 bands of 5; nodes that share a band meet in a bucket. Signatures rule
out unlikely pairs, full shingle sets confirm the rest, and links are joined into
components.

A bucket's members are compared with its least member first. Most buckets then
belong to one component and need no further look. Nodes of the others are compared
with each other in blocks of bounded size, so that no link is missed: a task counts
the shingles that its texts share and returns only the links that join components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.components import components
from cardlake.llm.shingles import shingle_sets
from cardlake.llm.text import read_table
from cardlake.session import ensure_checkpoint_dir

BANDS, ROWS = 30, 5
BLOCK = 512  # texts on each side of a comparison of all with all
COLUMNS = 1 << 13
# An estimate from 150 minima is off by 0.25 or more in fewer than one of 10 ** 12 pairs at 0.8.
ESTIMATE_MARGIN = 0.25
CHUNK = 1 << 16  # shingles hashed at once, to stay in the processor's cache

_random = np.random.Generator(np.random.PCG64(11))
FACTORS = _random.integers(0, 1 << 64, BANDS * ROWS, np.uint64) | np.uint64(1)
TERMS = _random.integers(0, 1 << 64, BANDS * ROWS, np.uint64)
BAND_WEIGHTS = _random.integers(0, 1 << 64, ROWS, np.uint64) | np.uint64(1)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of each hash over each set; one row per set, none of them empty."""
    out = np.empty((len(sets), len(FACTORS)), np.uint64)
    sizes = np.cumsum([0] + [len(s) for s in sets])
    first = 0
    while first < len(sets):
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + CHUNK, "right")) - 1)
        values, starts = np.concatenate(sets[first:last]), sizes[first:last] - sizes[first]
        for k in range(len(FACTORS)):
            out[first:last, k] = np.minimum.reduceat(values * FACTORS[k] + TERMS[k], starts)
        first = last
    return out


def signed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets), ``signature`` and ``bands``."""

    @F.pandas_udf("n_shingles bigint, set_key binary, signature binary, bands array<bigint>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = shingle_sets(texts)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys, signatures, bands = ([None] * len(sets) for _ in range(3))
            least = minima([sets[i] for i in full])
            banded = (least.reshape(-1, BANDS, ROWS) * BAND_WEIGHTS).sum(2, dtype=np.uint64).view(np.int64)
            short = (least >> np.uint64(56)).astype(np.uint8) ^ (least >> np.uint64(20)).astype(np.uint8)
            for i, low, band in zip(full, short, banded, strict=True):
                total = sets[i].sum(dtype=np.uint64), np.bitwise_xor.reduce(sets[i])
                keys[i], signatures[i], bands[i] = np.array(total).tobytes(), low.tobytes(), band
            yield pd.DataFrame(
                {"n_shingles": [len(s) for s in sets], "set_key": keys, "signature": signatures, "bands": bands}
            )

    return docs.select("doc_id", sign("text").alias("signed")).select("doc_id", "signed.*")


def confirmed(pairs: DataFrame, signatures: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets share at least ``percent`` of their union."""

    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series) -> pd.Series:
        same = np.frombuffer(b"".join(a), np.uint8) == np.frombuffer(b"".join(b), np.uint8)
        return pd.Series(same.reshape(len(a), -1).mean(1) >= percent / 100 - ESTIMATE_MARGIN)

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(shingle_sets(a), shingle_sets(b), strict=True):
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pd.Series(out, dtype=bool)

    def both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("doc_id").alias(side), F.col(value).alias(f"{value}_{side}")), side)
        return pairs

    hopeful = both(pairs, signatures, "signature").where(likely("signature_a", "signature_b")).select("a", "b")
    return both(hopeful, texts, "text").where(similar("text_a", "text_b")).select("a", "b")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share, as a square matrix."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(counts > 1) - 1
    owners, columns = owners[counts[columns] > 1], common[columns[counts[columns] > 1]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common[-1]) + 1, COLUMNS):
        here = (columns >= start) & (columns < start + COLUMNS)
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owners[here], columns[here] - start] = 1
        shared += has @ has.T
    return shared.astype(np.int64)


def joining_links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between rows of different labels, as few as join all labels that have any."""
    sets = shingle_sets(rows["text"])
    sizes, shared = np.array([len(s) for s in sets]), shared_counts(sets)
    labels = rows["label"].to_numpy()
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    above: dict[int, int] = {}

    def top(label: int) -> int:
        while label in above:
            label = above[label]
        return label

    links = []
    for a, b in np.argwhere(np.triu(linked & (labels[:, None] != labels))):
        x, y = top(labels[a]), top(labels[b])
        if x != y:
            above[max(x, y)] = min(x, y)
            links.append((labels[a], labels[b]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def all_links(undecided: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between the labels of nodes that share buckets; rows of ``bucket``, ``node`` and ``label``."""
    least = undecided.groupBy("bucket").agg(F.min("node").alias("b"))
    chains = components(undecided.join(least, "bucket").select(F.col("node").alias("a"), "b"))
    nodes = undecided.select("node", "label").distinct().join(chains, "node", "left")
    nodes = nodes.select("node", "label", F.coalesce("component", "node").alias("chain"))
    sizes = nodes.groupBy("chain").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (
        nodes.join(sizes, "chain")
        .select("chain", "node", "label", own.alias("own"), other.alias("other"))
        .join(texts.withColumnRenamed("doc_id", "node"), "node")
        .groupBy("chain", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .applyInPandas(lambda rows: joining_links(rows, percent), "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to, ``kept`` marks the
    document that has it. Documents without words are linked with nothing. Rows
    with the same doc_id count as one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = signed(docs).checkpoint()
    first = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    nodes = rows.join(first.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    banded = nodes.select(F.col("doc_id").alias("node"), F.posexplode("bands").alias("band", "value")).select(
        "node", F.xxhash64("band", "value").alias("bucket")
    )
    shared = banded.groupBy("bucket").agg(F.min("node").alias("pivot"), F.count("*").alias("size"))
    members = banded.join(shared.where(F.col("size") > 1), "bucket").select("bucket", "node", "pivot").checkpoint()
    involved = members.select(F.col("node").alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]).checkpoint()
    signatures = nodes.select("doc_id", "signature").join(involved, "doc_id", "left_semi")

    pairs = members.where(F.col("node") != F.col("pivot")).select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    links = components(confirmed(pairs.distinct(), signatures, texts, percent))
    labelled = members.join(links, "node", "left").select(
        "bucket", "node", "pivot", F.coalesce("component", "node").alias("label")
    )
    # The pivot has met everyone: a bucket is settled if the others are of one label.
    labels = labelled.where(F.col("node") != F.col("pivot")).groupBy("bucket").agg(
        F.min("label").alias("low"), F.max("label").alias("high")
    )
    undecided = labelled.join(labels.where(F.col("low") != F.col("high")), "bucket", "left_semi").checkpoint()
    links = links.select(F.col("node").alias("a"), F.col("component").alias("b"))
    links = components(links.unionByName(all_links(undecided, texts, percent)))
    return (
        rows.join(first, "set_key", "left")
        .join(links, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The input rows without documents that are near copies of one with a smaller id."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 85)
