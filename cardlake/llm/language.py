"""Language identification in two steps: first the family, then the language within it.

A text is described by how often each hashed 3-byte sequence occurs in it.
Linear support vector machines decide one against one: between families first,
then between the closely related languages of the chosen family. The machines
learn from at most MAX_TRAINING texts per language; whole texts are classified
in one pass, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.text import pack, read_table

# Families of languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("de", "en", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
    "uralic": ("fi", "et", "hu"),
    "baltic": ("lt", "lv"),
    "indo-aryan": ("hi", "bn", "ur", "pa", "gu", "mr", "ne"),
    "turkic": ("tr", "az", "kk", "uz"),
    "semitic": ("ar", "he", "mt"),
}
MAX_TRAINING = 1000
FEATURE_BITS = 10
FEATURES = 1 << FEATURE_BITS
PENALTY = 1000.0
UNKNOWN = "und"


def family(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang.lower() in codes), lang)


def letters() -> np.ndarray:
    """Byte table: ASCII letters in lower case, bytes beyond ASCII as they are, all else a space."""
    table = np.full(256, 32, np.uint32)
    table[128:] = np.arange(128, 256)
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


def hashed(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Feature number of each 3-byte sequence, texts in a row, and where each text begins."""
    raw = [f"  {t or ''} ".encode() for t in texts]
    starts = np.cumsum([0] + [len(r) for r in raw[:-1]])
    codes = letters()[np.frombuffer(b"".join(raw) + b"  ", np.uint8)]
    keys = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)
    return keys >> np.uint32(32 - FEATURE_BITS), starts


@F.pandas_udf(T.ArrayType(T.FloatType()))
def features(texts: pd.Series) -> pd.Series:
    """Share of each feature in a text, in thousandths."""
    keys, starts = hashed(texts)
    parts = np.split(keys, starts[1:])
    return pd.Series([np.bincount(p, minlength=FEATURES).astype(np.float32) * (1000 / len(p)) for p in parts])


@dataclass(frozen=True)
class Duel:
    """A machine between two classes: positive margins speak for ``second``."""

    first: str
    second: str
    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class Model:
    """Machines between families, and between the languages of each family."""

    families: dict[str, list[str]]
    between: list[Duel]
    within: dict[str, list[Duel]]


def separate(rows: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Weights, intercept last, of a linear support vector machine with squared hinge loss; sides are -1 and 1.

    Each step solves the least-squares problem of the rows inside the margin,
    until these rows are the same as after an earlier step.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    inside = np.ones(len(rows), bool)
    seen: set[bytes] = set()
    while inside.tobytes() not in seen:
        seen.add(inside.tobytes())
        own = rows[inside]
        weights = np.linalg.solve(own.T @ own + PENALTY * np.eye(rows.shape[1]), own.T @ sides[inside])
        inside = sides * (rows @ weights) < 1
    return weights


def fit_duel(rows: pd.DataFrame) -> pd.DataFrame:
    """One machine from the rows of one duel; at most MAX_TRAINING rows per language."""
    rows = rows.sort_values(["side", "place"])
    weights = separate(np.stack(rows["features"]).astype(float), rows["side"].to_numpy(float))
    return pd.DataFrame({"duel": rows["duel"].iloc[:1], "weights": [weights]})


def train(labelled: DataFrame) -> Model:
    """Learns from rows of ``text`` and ``lang``, at most MAX_TRAINING texts per language, chosen by hash.

    Copies of a text count once, so that they can't push out all others. The machines are fitted side by side, one per task.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = F.approx_count_distinct(F.xxhash64("text"))
    sizes = {r[0]: max(1, r[1]) for r in labelled.groupBy("lang").agg(texts).collect()}
    families: dict[str, list[str]] = {}
    for lang in sorted(sizes):
        families.setdefault(family(lang), []).append(lang)
    between = list(combinations(sorted(families), 2))
    within = {f: list(combinations(own, 2)) for f, own in families.items()}
    classes = [(families[a], families[b]) for a, b in between]
    classes += [([a], [b]) for own in within.values() for a, b in own]
    if not classes:
        return Model(families, [], {f: [] for f in families})

    # Twice the share that is needed goes on to the exact choice, so that only a few texts are sorted.
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, 2 * MAX_TRAINING / n)])
    first = Window.partitionBy("lang").orderBy("place", "text")
    duels = F.array(
        *[
            F.struct(
                F.lit(k).alias("duel"),
                F.when(F.col("lang").isin(a), -1).when(F.col("lang").isin(b), 1).alias("side"),
            )
            for k, (a, b) in enumerate(classes)
        ]
    )
    fitted = (
        labelled.withColumn("place", F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20))
        .where(F.col("place") < share[F.col("lang")])
        .dropDuplicates(["lang", "place"])
        .withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") <= MAX_TRAINING)
        .select(features("text").alias("features"), "place", F.inline(F.filter(duels, lambda d: d["side"].isNotNull())))
        .groupBy("duel")
        .applyInPandas(fit_duel, "duel int, weights array<double>")
    )
    weights = {r["duel"]: np.array(r["weights"]) for r in fitted.collect()}
    names = between + [pair for own in within.values() for pair in own]
    machines = iter([Duel(a, b, weights[k][:-1], weights[k][-1]) for k, (a, b) in enumerate(names)])
    return Model(
        families,
        [next(machines) for _ in between],
        {f: [next(machines) for _ in own] for f, own in within.items()},
    )


def winners(classes: list[str], duels: list[Duel], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text the class that wins most duels, then by margin, and how sure its duels are (0 to 1)."""
    n = margins.shape[0]
    wins, sure = np.zeros((n, len(classes))), np.zeros((n, len(classes)))
    for k, duel in enumerate(duels):
        a, b = classes.index(duel.first), classes.index(duel.second)
        p = 1 / (1 + np.exp(-2 * np.clip(margins[:, k], -30, 30)))
        for c, q in ((a, 1 - p), (b, p)):
            wins[:, c] += q > 0.5
            sure[:, c] += q
    best = np.argmax(wins + sure / (len(duels) + 1), axis=1)
    rivals = max(1, len(classes) - 1)
    return best, np.where(len(classes) > 1, sure[np.arange(n), best] / rivals, 1.0)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``row`` (the input row), ``lang_pred`` and ``score`` for each row, from ``text`` alone.

    A null text, one without a letter, or a model that learned no language gives
    ``und`` with score 0.
    """
    duels = [*model.between, *(d for own in model.within.values() for d in own)]
    weights = np.stack([d.weights * 1000 for d in duels], 1).astype(np.float32) if duels else np.zeros((FEATURES, 0))
    intercepts = np.array([d.intercept for d in duels])
    names = sorted(model.families)

    @F.pandas_udf("lang_pred string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            keys, starts = hashed(texts)
            sizes = np.diff(np.append(starts, len(keys)))
            margins = np.empty((len(texts), len(duels)))
            for k in range(len(duels)):
                margins[:, k] = np.add.reduceat(weights[:, k][keys], starts, dtype=np.float64) / sizes + intercepts[k]
            top, score = winners(names, model.between, margins[:, : len(model.between)])
            lang, at = np.empty(len(texts), object), len(model.between)
            for i, name in enumerate(names):
                own = model.within[name]
                here = top == i
                best, sure = winners(model.families[name], own, margins[here, at : at + len(own)])
                lang[here] = np.array(model.families[name], object)[best]
                score[here] *= sure
                at += len(own)
            yield pd.DataFrame({"lang_pred": lang, "score": score})

    rows = docs.select(pack(docs).alias("row"))
    known = F.coalesce(F.col("row.text").rlike(r"\p{L}"), F.lit(False))
    if not names:
        return rows.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.withColumn("found", classify("row.text")).select(
        "row",
        F.when(known, F.col("found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, F.col("found.score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; two thirds of the labels are learned from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs.where(~held_out).select("text", "lang"))
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    return predict(rows, model).select("row.doc_id", "row.held_out", "lang_pred", "score")
