"""Mixing sources to target weights, as a curriculum that changes over training.

Each source gets a share of the mix by weight, up to two passes over its text;
what it can't use goes to the others by weight. A source's weight moves
linearly during training from ``start`` times its mean to ``2 - start`` times.
Integrating that line gives the words a source has delivered by any moment;
inverting it gives the moment at which each document's turn comes. Documents
are then range-sorted by that position.

A source may hold most of the rows: its documents are put in hash order and
their running word counts are built from many hash ranges, never in one task.
Only the table of sources, one row each, is handled as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.text import pack, read_table
from cardlake.session import ensure_checkpoint_dir

# Weights of the sources in code-point order of their names, repeating, and each
# weight's level at the start of training relative to its mean.
WEIGHTS = (5, 2, 1)
STARTS = (0.5, 1.0, 1.5)
MIX_SHARE = 1.5  # words in the mix, relative to all words there are
MAX_PASSES = 2
RANGE_BITS = 12  # a source's hash order is split into 2 ** 12 ranges


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source its words, target and schedule, from rows of ``source`` and ``size``.

    With sources in order of ``limit / weight``, the level at which sources stop
    being limited is the greatest of ``(mix - limits so far) / weights to come``.
    ``linear`` and ``square`` are the same for all rows: the mix holds
    ``linear * t + square * t ** 2`` words by moment t of training.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)
    everything = Window.partitionBy(F.lit(0))
    ranked = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    onwards = ranked.rowsBetween(0, Window.unboundedFollowing)
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(everything))
    return (
        totals.withColumn("order", order)
        .withColumn("weight", F.get(F.array(*map(F.lit, WEIGHTS)), "order"))
        .withColumn("start", F.get(F.array(*map(F.lit, STARTS)), "order"))
        .withColumn("limit", MAX_PASSES * F.col("source_size"))
        .withColumn("mix", MIX_SHARE * F.sum("source_size").over(everything))
        .withColumn("spent", F.coalesce(F.sum("limit").over(before), F.lit(0)))
        .withColumn("level", (F.col("mix") - F.col("spent")) / F.sum("weight").over(onwards))
        .withColumn("target", target)
        .withColumn("linear", F.sum(F.col("target") * F.col("start")).over(everything))
        .withColumn("square", F.sum(F.col("target") * (1 - F.col("start"))).over(everything))
        .select("source", "source_size", "target", "start", "linear", "square")
    )


def placed(sized: DataFrame, seed: int = 42) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``turns`` to rows of ``doc_id``, ``source`` and ``size``.

    ``turns`` is an array of (taken, position): the words taken on each pass
    over the source and where in the mix they begin. The last document of a
    source's last pass is taken in part, so a source's words add up to its
    target. Documents without words have no turn. Results depend on ``doc_id``
    and ``seed`` alone; of rows with equal ids, any may come first.
    """
    hashed = sized.withColumn("place", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "range", F.shiftright("place", 64 - RANGE_BITS)
    )
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        hashed.groupBy("source", "range")
        .agg(F.sum("size").alias("range_size"))
        .select("source", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("offset"))
    )
    plan = (
        offsets.alias("o")
        .join(source_targets(sized).alias("t"), F.expr("o.source <=> t.source"))
        .select("o.*", "source_size", "target", "start", "linear", "square")
    )
    within = Window.partitionBy("source", "range").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ordered = hashed.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))

    def turn(n: Column) -> Column:
        begin = n * F.col("source_size") + F.col("before") + F.col("offset")
        taken = F.least(F.greatest(F.floor("target") - begin, F.lit(0)), F.col("size"))
        share, start = F.least(begin / F.col("target"), F.lit(1.0)), F.col("start")
        moment = F.when(start == 1, share).otherwise(
            (F.sqrt(start * start + 4 * (1 - start) * share) - start) / (2 * (1 - start))
        )
        position = F.floor(F.col("linear") * moment + F.col("square") * moment * moment)
        return F.struct(taken.cast("long").alias("taken"), position.cast("long").alias("position"))

    turns = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1)), turn), lambda t: t["taken"] > 0)
    return (
        ordered.alias("d")
        .join(plan.alias("p"), F.expr("d.source <=> p.source AND d.range = p.range"))
        .select("d.*", "source_size", "target", "offset", "start", "linear", "square")
        .withColumn("turns", turns)
        .select(*sized.columns, "source_size", "target", "turns")
    )


def training_order(docs: DataFrame) -> DataFrame:
    """The mix: input rows in training order, once per pass, with two new columns.

    ``mix_words`` is how many of the text's words the mix uses, all but once per
    source the whole text. Sorted by ``mix_position`` over all partitions. Input
    columns of these two names are replaced.
    """
    docs = docs.drop("mix_position", "mix_words")
    rows = docs.select(pack(docs).alias("row"), "doc_id", "source", n_words(F.col("text")).alias("size"))
    turns = placed(rows).select("row", F.explode("turns").alias("turn"))
    return turns.orderBy("turn.position", "row.doc_id").select(
        "row.*", F.col("turn.position").alias("mix_position"), F.col("turn.taken").alias("mix_words")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its words, its source's words and target, and the words the mix takes."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, tables_dir, "documents")
    # Three small columns: kept, so that texts are read once.
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("size")).checkpoint()
    position = F.get("turns", F.lit(0))["position"]
    taken = F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["taken"])
    return (
        placed(sized)
        .select("doc_id", "size", "source_size", "target", taken.alias("taken"), position.alias("position"))
        .orderBy("position", "doc_id")
    )
