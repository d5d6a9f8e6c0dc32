"""Collocations: phrases whose words stand together far more often than apart.

Text is a graph: a node is three words in a row, an edge leads to the next three and
so stands for four. Only edges are counted over the corpus. A word before the end of a
piece has an edge too, which just has fewer words. The flow through a node is the sum
of its edges, ended ones included, and gives the count of its three words; the counts
of two words and of one follow in the same way.

Where all flow enters and leaves a node by one edge each, the edges belong to one
longer passage, such as a licence line. These are joined, to show where a phrase is from.
"""

from __future__ import annotations

import itertools
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions.money import nonneg_div
from cardlake.llm.text import read_table
from cardlake.session import ensure_checkpoint_dir, work_path

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
# A longer phrase replaces a part of it from this percentage of the part's count on.
REPLACES_PERCENT = 80
UNKNOWN_LANGUAGE = "und"

# Bytes of text whose edges are counted together before they leave a task.
CHUNK_BYTES = 8_000_000

# No UTF-8 text has the byte 0xFF; it stands for the end of a piece.
END = b"\xff"
TO_PIECES = bytes.maketrans(
    string.ascii_uppercase.encode() + b".,;:!?\n\x0b\x0c\r\t",
    string.ascii_lowercase.encode() + END * 10 + b" ",
)

EDGES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])

# The commonest words of some documents travel as two signs each. Which ones these are
# changes the size of what is sent, never the result.
CODES = ["".join(pair) for pair in itertools.product(map(chr, range(33, 127)), repeat=2)]
CODE_DOCUMENTS = 2000
# A pair of words that starts more than this share of all phrases is dealt to several tasks.
BUSY_SHARE = 1 / 1000
# Control signs in a word, which would sort before the space, are written as this and a letter.
ESCAPE = "\x7f"
CONTROL = re.compile(r"[\x00-\x1f\x7f]")
ESCAPED = re.compile(r"\x7f(.)")


def _joined(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One number for each distinct pair, and the two parts of each such number."""
    a, firsts = pd.factorize(first)
    b, seconds = pd.factorize(second)
    pair, pairs = pd.factorize(a * np.int64(len(seconds)) + b)
    return pair, firsts[pairs // len(seconds)], seconds[pairs % len(seconds)]


def coded(word: str, codes: dict[str, str]) -> str:
    """A word's code, or the word itself, marked by a tab if it is as short as a code."""
    if word in codes:
        return codes[word]
    word = CONTROL.sub(lambda m: ESCAPE + chr(ord(m[0]) + 64), word)
    return word if len(word) > 2 else "\t" + word


def spelled(name: str, meaning: dict[str, str]) -> str:
    """The word that ``coded`` turned into ``name``."""
    return meaning.get(name) or ESCAPED.sub(lambda m: chr(ord(m[1]) - 64), name.removeprefix("\t"))


def _edges(lang: str, texts: list[bytes], codes: dict[str, str]) -> pa.RecordBatch:
    """The edges that start at each word of the texts, with their counts."""
    tokens = END.join(texts).translate(TO_PIECES).replace(END, b" \xff ").split()
    tokens += [END] * LONGEST
    numbered = pa.array(tokens, pa.binary()).dictionary_encode()
    ids, words = numbered.indices.to_numpy().astype(np.int64), numbered.dictionary
    end = pc.index(words, END).as_py()
    steps = [ids[: 1 - LONGEST]]
    for k in range(1, LONGEST):
        following = ids[k : len(ids) - LONGEST + 1 + k]
        steps.append(np.where(steps[-1] == end, end, following))
    steps = [s[ids[: 1 - LONGEST] != end] for s in steps]
    size = np.int64(len(words))
    edge, first, second = _joined(steps[0] * size + steps[1], steps[2] * size + steps[3])
    steps = [first // size, first % size, second // size, second % size]
    names = pa.array([None if w == END else coded(w.decode(), codes) for w in words.to_pylist()], pa.string())
    phrases = pc.binary_join_element_wise(*[names.take(pa.array(s)) for s in steps], " ", null_handling="skip")
    langs = pa.array([lang]).take(pa.array(np.zeros(len(first), np.int32)))
    return pa.RecordBatch.from_arrays([langs, phrases, pa.array(np.bincount(edge, minlength=len(first)))], schema=EDGES)


def _count_edges(codes: dict[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                waiting.setdefault(lang, []).append(text.as_py())
                size[lang] = size.get(lang, 0) + len(waiting[lang][-1])
                if size[lang] >= CHUNK_BYTES:
                    yield _edges(lang, waiting.pop(lang), codes)
                    del size[lang]
        for lang, texts in waiting.items():
            yield _edges(lang, texts, codes)

    return count


class Flow:
    """Adds up edges that arrive in order, and passes each node's total on to the next shorter phrase.

    Only the last phrase of each length is held, as the next edge may belong to it too.
    """

    def __init__(self, words: int, min_count: int, busy: set[str]):
        self.words, self.busy = words, busy
        # Single words, and pairs dealt to several tasks, are not complete yet.
        self.min_count = min_count if words > 1 else 0
        self.held = pa.table({"phrase": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        self.shorter = Flow(words - 1, min_count, busy) if words > 1 else None

    def add(self, edges: pa.Table, last: bool = False) -> list[pa.Table]:
        """The phrases that are now complete and frequent enough, of all lengths up to ``words``."""
        rows = pa.concat_tables([self.held, edges]).combine_chunks()
        if len(rows):
            # Equal phrases stand together: add up from each new one to the next.
            names = rows["phrase"]
            new = np.append(True, pc.not_equal(names.slice(1), names.slice(0, len(rows) - 1)).to_numpy())
            first = np.flatnonzero(new)
            rows = pa.table({"phrase": names.take(pa.array(first)), "n": np.add.reduceat(rows["n"].to_numpy(), first)})
        whole = len(rows) if last else max(0, len(rows) - 1)
        self.held, rows = rows.slice(whole), rows.slice(0, whole)
        own = pc.equal(pc.count_substring(rows["phrase"], " "), self.words - 1)
        enough = pc.greater_equal(rows["n"], self.min_count)
        if self.words == 2 and self.busy:
            enough = pc.or_(enough, pc.is_in(rows["phrase"], pa.array(sorted(self.busy))))
        found = [rows.filter(pc.and_(own, enough))]
        if self.shorter:
            cut = pc.list_element(pc.split_pattern(rows["phrase"], " ", max_splits=1, reverse=True), 0) if len(rows) else rows["phrase"]
            rows = pa.table({"phrase": pc.if_else(own, cut, rows["phrase"]), "n": rows["n"]})
            found += self.shorter.add(rows, last)
        return found


def _add_flows(min_count: int, busy: set[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flows: dict[str, Flow] = {}

        def named(lang: str, found: list[pa.Table]) -> Iterator[pa.RecordBatch]:
            rows = pa.concat_tables(found)
            langs = pa.array([lang]).take(pa.array(np.zeros(len(rows), np.int32)))
            yield from pa.table([langs, rows["phrase"], rows["n"]], schema=EDGES).to_batches()

        for batch in batches:
            table = pa.Table.from_batches([batch]).cast(EDGES)
            for lang in pc.unique(table["lang"]).to_pylist():
                own = table.filter(pc.equal(table["lang"], lang)).select(["phrase", "n"])
                yield from named(lang, flows.setdefault(lang, Flow(LONGEST, min_count, busy)).add(own))
        for lang, flow in flows.items():
            yield from named(lang, flow.add(flow.held.slice(0, 0), last=True))

    return add


def _beginning(words: int) -> Column:
    return F.substring_index("phrase", " ", words)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` (up to four) and ``n``, for phrases that occur ``min_count`` times.

    The empty phrase, of no words, has the number of all words and is always there.
    Null texts are empty; a null language is ``und``.
    """
    edge = "lang string, phrase string, n bigint"
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text").where(F.length("text") > 0)
    some = texts.limit(CODE_DOCUMENTS).mapInArrow(_count_edges({}), edge)
    words = some.groupBy(_beginning(1).alias("word")).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(len(CODES)).collect()
    codes = {spelled(row.word, {}): code for row, code in zip(words, CODES, strict=False)}
    meaning = {code: word for word, code in codes.items()}
    pairs = some.groupBy(_beginning(2).alias("pair")).agg(F.sum("n").alias("n")).where(F.col("n") > BUSY_SHARE * sum(r.n for r in words))
    busy = {" ".join(coded(spelled(w, {}), codes) for w in row.pair.split(" ")) for row in pairs.collect()}

    @F.pandas_udf("string")
    def in_words(phrases: pd.Series) -> pd.Series:
        return phrases.map(lambda p: " ".join(spelled(w, meaning) for w in p.split(" ")))

    # The edges that start with the same two words meet in one task; those of busy pairs, with the same three.
    task = F.when(_beginning(2).isin(sorted(busy)), _beginning(LONGEST - 1)).otherwise(_beginning(2))
    edges = texts.mapInArrow(_count_edges(codes), edge).repartition("lang", task).sortWithinPartitions("phrase")
    counts = edges.mapInArrow(_add_flows(min_count, busy), edge).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= min_count).select("lang", in_words("phrase").alias("phrase"), "n")
    single = F.sum(F.when(F.instr("phrase", " ") == 0, F.col("n")))
    every_word = counts.groupBy("lang").agg(single.alias("n")).select("lang", F.lit("").alias("phrase"), "n")
    length = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return frequent.unionByName(every_word).select("lang", "phrase", length.alias("words"), "n")


def passages(counts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``passage``: the longer passage that every occurrence of a four-word phrase belongs to.

    Phrases that no others continue have no row. The first words of a piece have
    nothing before them, so edges never form a ring.
    """
    edges, nodes = (counts.where(F.col("words") == w) for w in (LONGEST, LONGEST - 1))
    last_words = F.substring_index("phrase", " ", 1 - LONGEST)
    sole = nodes.select("lang", F.col("phrase").alias("node"), "n")
    into = edges.select("lang", F.col("phrase").alias("before"), last_words.alias("node"), "n").join(sole, ["lang", "node", "n"])
    out = edges.select("lang", "phrase", _beginning(LONGEST - 1).alias("node"), "n").join(sole, ["lang", "node", "n"])
    links = out.join(into.drop("n"), ["lang", "node"]).select("lang", "phrase", "before").checkpoint()
    # ``first`` is the phrase ``steps`` words before; each round doubles the steps.
    starts = links.select("lang", F.col("before").alias("phrase")).join(links, ["lang", "phrase"], "left_anti")
    paths = links.select("lang", "phrase", F.col("before").alias("first"), F.lit(1).alias("steps"))
    # Each round is written as a table: a checkpoint would carry over what Spark has
    # inferred about its columns, which doubles with each join of the paths to themselves.
    spark, folder = counts.sparkSession, work_path(counts.sparkSession, "passages", fresh=True)
    for number in itertools.count():
        on = paths.select("lang", F.col("phrase").alias("first"), F.col("first").alias("further"), F.col("steps").alias("more"))
        if paths.join(on, ["lang", "first"], "left_semi").isEmpty():
            break
        longer = paths.join(on, ["lang", "first"], "left").select(
            "lang",
            "phrase",
            F.coalesce("further", "first").alias("first"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
        )
        longer.write.parquet(f"{folder}/{number}")
        paths = spark.read.parquet(f"{folder}/{number}")
    members = paths.unionByName(starts.select("lang", "phrase", F.col("phrase").alias("first"), F.lit(0).alias("steps")))
    step = F.struct("steps", F.substring_index("phrase", " ", -1).alias("word"))
    text = members.groupBy("lang", "first").agg(F.array_sort(F.collect_list(step)).alias("path"))
    following = F.expr("transform(slice(path, 2, size(path)), x -> x.word)")
    whole = text.select("lang", "first", F.concat_ws(" ", "first", following).alias("passage"))
    return members.join(whole, ["lang", "first"]).select("lang", "phrase", "passage")


def _without_parts(phrases: DataFrame) -> DataFrame:
    """Without phrases that mostly occur inside one longer phrase."""
    words = F.split("phrase", " ")

    def parts(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.col("words") - size + 1)
        return F.when(F.col("words") > size, F.transform(starts, lambda i: F.array_join(F.slice(words, i, size), " ")))

    shorter = F.array_compact(F.array(*[parts(size) for size in range(2, LONGEST)]))
    inside = phrases.where(F.col("words") > 2).select(
        "lang", F.col("n").alias("longer"), F.explode(F.flatten(shorter)).alias("phrase")
    )
    most = inside.groupBy("lang", "phrase").agg(F.max("longer").cast("decimal(20,0)").alias("longer"))
    mostly = F.col("longer") * 100 >= F.col("n").cast("decimal(20,0)") * REPLACES_PERCENT
    return phrases.join(most, ["lang", "phrase"], "left").where(~F.coalesce(mostly, F.lit(False))).drop("longer")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of two to four words: ``lang, rank, phrase, a, l, r, n, score, passage``.

    ``a`` is the phrase's count, ``l`` and ``r`` those of its two parts where they hold
    together least, ``score`` is 1,000,000 times twice ``a`` by ``l + r``, rounded down,
    and ``n`` the number of the language's words. Ties go to the larger ``a``, then to the
    first phrase. ``passage`` is null where the phrase belongs to no longer passage.
    Texts without a frequent phrase give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = phrase_counts(docs, min_count).checkpoint()
    phrases = _without_parts(counts.where(F.col("words") >= 2))
    cut = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "words")
    cut = cut.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cut = cut.withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    twice = F.col("a").cast("decimal(38,0)") * 2_000_000
    weakest = F.min(F.struct(nonneg_div(twice, F.col("l") + F.col("r")).alias("score"), "k", "l", "r"))
    scored = cut.groupBy("lang", "phrase", "a").agg(weakest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    sizes = counts.where(F.col("words") == 0).select("lang", "n")
    return (
        best.join(sizes, "lang")
        .join(passages(counts), ["lang", "phrase"], "left")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "passage")
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of all documents, by language."""
    return collocations(read_table(spark, tables_dir, "documents"))
