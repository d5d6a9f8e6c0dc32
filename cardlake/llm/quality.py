"""Document quality by weak supervision.

Five rules look at simple counts of a text. Each votes "bad", "good" or
abstains. No rule is trusted by itself: expectation-maximisation learns from
the votes over all documents how often each rule votes bad on good documents and
on those with each kind of fault, and a document is kept if its posterior probability of being good is
at least one half.

Everything runs in Spark's own functions. The model is fitted on the counts of
vote patterns, of which there are at most 3 ** 5 whatever the corpus size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.text import let, pack, read_table, words
from cardlake.session import ensure_checkpoint_dir

RULES = ("word_length", "symbols", "repeats", "lines", "capitals")
BAD, ABSTAIN, GOOD = 0, 1, 2
# Beliefs before any document is seen: chances of (bad, abstain, good) votes on a
# good document, by the rule that finds a document's fault, and by other rules on
# a faulty document; the share of good documents; how many documents this weighs.
# The first two beliefs weigh as much as the whole corpus: from votes alone, a
# common fault can't be told from a trait of good documents.
ON_GOOD, OWN_FAULT, OTHER_FAULT = (0.002, 0.018, 0.980), (0.980, 0.018, 0.002), (0.100, 0.100, 0.800)
PRIOR_GOOD = 0.9
PRIOR_DOCUMENTS = 50.0


def repeat_words(tokens: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text, the first occurrence included.

    Each window becomes one long: the high bits of its hash, then its
    position. Sorting puts equal windows side by side without a shuffle. A text
    of n words leaves 64 - log2(n) bits to the hash.
    """

    def covered(hashes: Column) -> Column:
        n = F.size(hashes)
        bits = F.length(F.bin(n.cast("long")))

        def windows(bits: Column) -> Column:
            return F.transform(
                F.slice(hashes, 1, F.greatest(n - 2, F.lit(0))),
                lambda h, i: F.call_function(
                    "shiftleft", F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)), bits
                ).bitwiseOR(i.cast("long")),
            )

        def repeated(low: Column) -> Column:
            # Neighbours that differ in their position bits alone are equal windows.
            return let(
                F.sort_array(let(bits, windows)),
                lambda s: F.filter(
                    s,
                    lambda x, i: x.bitwiseXOR(F.get(s, i - 1)).between(0, low)
                    | x.bitwiseXOR(F.get(s, i + 1)).between(0, low),
                ),
            )

        def positions(low: Column) -> Column:
            return F.sort_array(F.transform(repeated(low), lambda x: x.bitwiseAND(low)))

        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
        return F.aggregate(
            let(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1, positions),
            start,
            lambda acc, p: F.struct((acc["n"] + p + 3 - F.greatest(p, acc["end"])).alias("n"), (p + 3).alias("end")),
            lambda acc: acc["n"],
        )

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), covered)


def counts(text: Column) -> dict[str, Column]:
    """The counts the rules look at; all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))

    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    per_word = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeat_words(w).alias("n_repeat_words"),
        ),
    )
    return {
        "per_word": per_word,
        "n_symbols": left(r"[^#*$%&|<>]+"),
        "per_line": let(
            lines,
            lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            ),
        ),
        "n_capitals": left(r"\P{Lu}+"),
    }


def with_counts(docs: DataFrame) -> DataFrame:
    """The packed input row beside the counts of its text."""
    out = docs.select(pack(docs).alias("row")).withColumns(counts(F.col("row.text")))
    return out.select("row", "per_word.*", "n_symbols", "per_line.*", "n_capitals")


def votes() -> dict[str, Column]:
    """One vote per rule: BAD, GOOD or ABSTAIN."""

    def vote(share: Column, good_below: float, bad_above: float) -> Column:
        return F.when(share > bad_above, BAD).when(share <= good_below, GOOD).otherwise(ABSTAIN)

    n = F.greatest(F.col("n_words"), F.lit(1))
    length = F.col("word_chars") / n
    return {
        "word_length": F.when(~length.between(2.5, 15), BAD).when(length.between(3, 10), GOOD).otherwise(ABSTAIN),
        "symbols": vote(F.col("n_symbols") / n, 0.05, 0.3),
        "repeats": vote(F.col("n_repeat_words") / n, 0.1, 0.3),
        "lines": vote(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.1, 0.4),
        "capitals": vote(F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)), 0.1, 0.3),
    }


@dataclass(frozen=True)
class VoteModel:
    """Classes of documents: good first, then one per rule for the fault it looks for.

    ``share`` holds the classes' shares of all documents, ``chances[c][r]`` the
    chances of a bad, abstaining and good vote of rule ``r`` on class ``c``.
    """

    share: list[float]
    chances: list[list[tuple[float, ...]]]

    def weights(self) -> list[tuple[float, list[list[float]]]]:
        """Per fault: its log odds against "good", and what each rule's vote adds to them."""
        good = self.chances[0]
        return [
            (
                math.log(share / self.share[0]),
                [[math.log(b / g) for b, g in zip(x, y, strict=True)] for x, y in zip(own, good, strict=True)],
            )
            for share, own in zip(self.share[1:], self.chances[1:], strict=True)
        ]

    def probability(self) -> Column:
        """Posterior probability of a good document, from the rules' vote columns."""
        faults = F.lit(0.0)
        for base, adds in self.weights():
            odds = F.lit(base)
            for rule, add in zip(RULES, adds, strict=True):
                odds = odds + F.get(F.array(*map(F.lit, add)), F.col(f"vote_{rule}"))
            faults = faults + F.exp(odds)
        return 1 / (1 + faults)


def fit_patterns(patterns: dict[tuple[int, ...], int]) -> VoteModel:
    """Expectation-maximisation over vote patterns and their document counts, until nothing moves."""
    faults, total = len(RULES), max(PRIOR_DOCUMENTS, sum(patterns.values()))
    believed = VoteModel(
        [PRIOR_GOOD] + [(1 - PRIOR_GOOD) / faults] * faults,
        [[ON_GOOD] * faults] + [[OWN_FAULT if r == c else OTHER_FAULT for r in range(faults)] for c in range(faults)],
    )
    model, moved = believed, 1.0
    while moved > 1e-5:
        weights = model.weights()
        share = [PRIOR_DOCUMENTS * x for x in believed.share]
        seen = [
            [[(total if c in (0, rule + 1) else PRIOR_DOCUMENTS) * p for p in row] for rule, row in enumerate(own)]
            for c, own in enumerate(believed.chances)
        ]
        for pattern, n in patterns.items():
            odds = [1.0] + [
                math.exp(base + sum(add[v] for add, v in zip(adds, pattern, strict=True))) for base, adds in weights
            ]
            for c, x in enumerate(odds):
                part = n * x / sum(odds)
                share[c] += part
                for rule, v in enumerate(pattern):
                    seen[c][rule][v] += part
        new = VoteModel(
            [x / sum(share) for x in share], [[tuple(x / sum(row) for x in row) for row in own] for own in seen]
        )
        moved = max(abs(a - b) for a, b in zip(new.share, model.share, strict=True))
        model = new
    return model


def fit(counted: DataFrame) -> VoteModel:
    """The vote model of a corpus from its counts. An empty corpus gives the prior beliefs."""
    names = [f"vote_{r}" for r in RULES]
    voted = counted.select(*[v.alias(f"vote_{r}") for r, v in votes().items()])
    rows = voted.groupBy(*names).count().collect()  # at most 3 ** 5 rows
    return fit_patterns({tuple(r[:-1]): r[-1] for r in sorted(rows)})


def judge(counted: DataFrame) -> DataFrame:
    """Adds ``base_failed``, ``probability`` and ``kept`` to documents with their counts.

    One result per input row, repeated rows included. A null or empty text has
    0 words and fails. ``base_failed`` marks texts under 50 words or with more
    than half of their words in repeated 3-word windows.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        counted.withColumns({f"vote_{r}": v for r, v in votes().items()})
        .withColumn("probability", fit(counted).probability())
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= 0.5))
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The input rows whose document is kept, with their own columns."""
    return judge(with_counts(docs)).where("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, verdict and quality probability of every document."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    # The counts are a few numbers per document: kept, so that texts are read once.
    counted = with_counts(docs).withColumn("row", F.struct("row.doc_id")).checkpoint()
    return judge(counted).select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "probability",
    )
