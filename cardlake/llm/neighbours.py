"""Nearest neighbours by inner product, through vantage-point trees.

A vantage-point tree halves its vectors again and again, into those near a chosen
vector and those further away. By the triangle inequality a search can skip a half
that is further off than the worst neighbour found so far. ``pruning`` relaxes this:
below 1, halves are skipped sooner, at a fraction of that distance, and a few
neighbours may be missed.

The largest inner product is the least distance once every vector has one more
coordinate that brings it to the length of the longest, and a query is scaled to it.

A small tree over a sample deals all vectors into cells. Each cell has a tree of its
own, and a query goes only to cells that can hold neighbours by the same rule.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.text import read_table
from cardlake.session import ensure_checkpoint_dir

NEIGHBOURS = 20
EVERY = 20
# For unit vectors such as text embeddings. How much a value misses depends on the
# data, so measure it; ``nearest`` itself finds all unless told otherwise.
UNIT_PRUNING = 0.3

# Vectors in the cell of one task, and cells at most; beyond that, each cell is dealt over several tasks.
CELL_ROWS = 10_000
MAX_CELLS = 256
SAMPLE_PER_CELL = 64
# Queries in one task.
QUERY_ROWS = 20_000
LEAF_ROWS = 1024
ROUNDING = 1e-9


def lifted(points: np.ndarray, longest: float) -> np.ndarray:
    """The points with the coordinate that brings each to the length ``longest``."""
    rest = np.sqrt(np.maximum(longest**2 - (points**2).sum(1), 0))
    return np.column_stack([points, rest])


def scaled(queries: np.ndarray, longest: float) -> np.ndarray:
    """The queries at the length ``longest``, with a further coordinate of 0."""
    length = np.sqrt((queries**2).sum(1, keepdims=True))
    return np.column_stack([queries * (longest / length), np.zeros(len(queries))])


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(1))


class VantageTree:
    """A tree over lifted points of length ``longest``; leaves have ``leaf_rows`` points or fewer."""

    def __init__(self, points: np.ndarray, longest: float, leaf_rows: int):
        self.points, self.longest, self.leaf_rows = points, longest, leaf_rows
        self.leaves: list[np.ndarray] = []
        self.root = self._grown(np.arange(len(points)))

    def _grown(self, rows: np.ndarray):
        if len(rows) > self.leaf_rows:
            # The point furthest from the first one looks at the others from outside.
            centre = self.points[rows[np.argmax(distances(self.points[rows], self.points[rows[0]]))]]
            far = distances(self.points[rows], centre)
            border = np.median(far)
            near = far <= border
            if not near.all():
                return centre, border, self._grown(rows[near]), self._grown(rows[~near])
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """The number of the leaf that each lifted point belongs to."""
        cells = np.zeros(len(points), np.int64)

        def sort(node, rows: np.ndarray) -> None:
            if isinstance(node, int):
                cells[rows] = node
            elif len(rows):
                centre, border, near, far = node
                inside = distances(points[rows], centre) <= border
                sort(near, rows[inside])
                sort(far, rows[~inside])

        sort(self.root, np.arange(len(points)))
        return cells

    def reached(self, queries: np.ndarray, radius: np.ndarray) -> list[list[int]]:
        """The leaves that may hold points within each query's radius."""
        cells: list[list[int]] = [[] for _ in queries]

        def visit(node, rows: np.ndarray) -> None:
            if isinstance(node, int):
                for row in rows:
                    cells[row].append(node)
            elif len(rows):
                centre, border, near, far = node
                off = distances(queries[rows], centre) - border
                visit(near, rows[off <= radius[rows] + ROUNDING])
                visit(far, rows[off >= -radius[rows] - ROUNDING])

        visit(self.root, np.arange(len(queries)))
        return cells

    def radius(self, least: np.ndarray) -> np.ndarray:
        """The distance at which the inner product of a scaled query and a point is ``least``."""
        return np.sqrt(np.maximum(2 * self.longest**2 - 2 * least, 0))

    def search(self, queries: np.ndarray, count: int, pruning: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and point, among them the ``count`` nearest points of each query and all ties of the last."""
        least = np.full(len(queries), -np.inf)
        slack = ROUNDING * self.longest**2
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def visit(node, rows: np.ndarray) -> None:
            if not len(rows):
                return
            if isinstance(node, int):
                leaf = self.leaves[node]
                products = queries[rows] @ self.points[leaf].T
                if len(leaf) >= count:
                    worst = np.partition(products, len(leaf) - count, axis=1)[:, len(leaf) - count]
                    least[rows] = np.maximum(least[rows], worst)
                query, point = np.nonzero(products >= least[rows, None] - slack)
                found.append((rows[query], leaf[point], products[query, point]))
                return
            centre, border, near, far = node
            off = distances(queries[rows], centre) - border
            visit(near, rows[off <= 0])
            visit(far, rows[off > 0])
            reach = np.where(np.isinf(least[rows]), np.inf, pruning * self.radius(np.maximum(least[rows], -self.longest**2)))
            visit(far, rows[(off <= 0) & (-off <= reach + ROUNDING)])
            visit(near, rows[(off > 0) & (off <= reach + ROUNDING)])

        visit(self.root, np.arange(len(queries)))
        query, point, product = (np.concatenate(x) for x in zip(*found, strict=True))
        good = product >= least[query] - slack
        return query[good], point[good]


def _first(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, count: int) -> np.ndarray:
    """The places of each query's ``count`` best scores, ties to the smaller id."""
    order = np.lexsort((vec_id, -score, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < count]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors that have an inner product with the others.

    Null and zero vectors take no part, nor those with null or non-finite parts or
    another number of parts than most vectors have.
    """
    parts = F.col("embedding").cast("array<double>")
    good = F.forall(parts, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    rows = vectors.select("vec_id", parts.alias("embedding")).where(F.col("vec_id").isNotNull() & good)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def nearest(vectors: DataFrame, every: int = EVERY, count: int = NEIGHBOURS, pruning: float = 1.0) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``count`` nearest vectors found for each query.

    Queries are the vectors whose id ``every`` divides; they are held against all
    others. ``score`` is the inner product; ties go to the smaller ``vec_id``. Equal
    vectors are searched once: only the ``count + 1`` smallest ids can be an answer.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = usable_vectors(vectors)
    in_order = Window.partitionBy("embedding").orderBy("vec_id")
    points = (
        rows.withColumn("copy", F.row_number().over(in_order))
        .where(F.col("copy") <= count + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .select(F.col("ids")[0].alias("point"), "ids", "embedding")
        .checkpoint()
    )
    asked = rows.where(F.col("vec_id") % every == 0)
    queries = asked.join(points, "embedding").select("vec_id", "point").checkpoint()

    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    n, most = points.agg(F.count(F.lit(1)), F.max(square)).first()
    longest = math.sqrt(most or 1.0)
    cells = min(MAX_CELLS, 2 ** max(0, math.ceil(math.log2(max(n, 1) / CELL_ROWS))))
    parts = max(1, math.ceil(n / (cells * CELL_ROWS)))
    asking = queries.select("point").distinct()
    blocks = max(1, math.ceil(asking.count() / QUERY_ROWS))
    sample = points.orderBy(F.xxhash64("point"), "point").limit(cells * SAMPLE_PER_CELL).select("embedding").collect()
    if not sample:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    seen = lifted(np.array([r.embedding for r in sample]), longest)
    regions = VantageTree(seen, longest, SAMPLE_PER_CELL)

    @F.pandas_udf("int")
    def home(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            cell = regions.cell_of(lifted(np.stack(batch), longest)) if len(batch) else []
            yield pd.Series(cell, dtype="int32")

    @F.pandas_udf("array<int>")
    def reached(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            if not len(batch):
                yield pd.Series([], dtype=object)
                continue
            ahead = scaled(np.stack(batch), longest)
            # Neighbours in the sample bound the distance of the true ones.
            products = np.sort(ahead @ seen.T, axis=1)
            reach = regions.radius(products[:, -count - 1]) * pruning if len(seen) > count else np.full(len(ahead), np.inf)
            yield pd.Series(regions.reached(ahead, reach))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        held, asks = group[~group["asks"]], group[group["asks"]]
        if held.empty or asks.empty:
            return pd.DataFrame({"point": [], "vec_id": [], "score": []})
        own, wanted = np.stack(held["embedding"]), np.stack(asks["embedding"])
        tree = VantageTree(lifted(own, longest), longest, LEAF_ROWS)
        query, point = tree.search(scaled(wanted, longest), count + 1, pruning)
        score = np.concatenate(
            [(wanted[query[i : i + 100_000]] * own[point[i : i + 100_000]]).sum(1) for i in range(0, len(query), 100_000)]
        )
        best = _first(query, score, held["point"].to_numpy()[point], count + 1)
        copies = held["ids"].to_numpy()[point[best]]
        times = np.fromiter(map(len, copies), np.int64, len(copies))
        query, score, ids = np.repeat(query[best], times), np.repeat(score[best], times), np.concatenate(copies)
        best = _first(query, score, ids, count + 1)
        return pd.DataFrame({"point": asks["point"].to_numpy()[query[best]], "vec_id": ids[best], "score": score[best]})

    every_block, every_part = (F.sequence(F.lit(0), F.lit(x - 1)) for x in (blocks, parts))
    held = points.select(
        "point", "ids", "embedding", F.lit(False).alias("asks"), home("embedding").alias("cell"),
        F.pmod(F.xxhash64("point"), F.lit(parts)).cast("int").alias("part"), F.explode(every_block).alias("block"),
    )
    asks = points.join(asking, "point", "left_semi").select(
        "point", "ids", "embedding", F.lit(True).alias("asks"), F.explode(reached("embedding")).alias("cell"),
        F.pmod(F.hash("point"), F.lit(blocks)).cast("int").alias("block"),
    )
    asks = asks.withColumn("part", F.explode(every_part)).select(held.columns)
    found = held.unionByName(asks).groupBy("cell", "part", "block").applyInPandas(search, "point bigint, vec_id bigint, score double")

    def ranked(frame: DataFrame, key: str, most: int) -> DataFrame:
        order = Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
        return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    best = ranked(found, "point", count + 1).drop("rank")
    answers = queries.withColumnRenamed("vec_id", "query_id").join(best, "point").where(F.col("query_id") != F.col("vec_id"))
    return ranked(answers, "query_id", count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every 20th vector among all embeddings."""
    return nearest(read_table(spark, tables_dir, "embeddings"), pruning=UNIT_PRUNING)
