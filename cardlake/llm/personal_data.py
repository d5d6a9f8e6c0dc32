"""Personal data in documents: known formats, and identifiers that stand where those usually stand.

E-mail and IP addresses, card and phone numbers are found by format, and secrets by the
name that they are assigned to. They are the seeds of a bootstrap: the two words before a seed are a lexical pattern. Patterns
and the identifiers they introduce form a graph. A pattern is as trustworthy as
the identifiers it introduces, an identifier as the patterns that introduce it; a
few rounds of Spark aggregation spread the seeds' certainty over the graph.
Words with digits that trusted patterns introduce are personal data too, if they are
about as long and as rich in digits as the seeds of their pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.text import read_table
from cardlake.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "secret", "other")
N_FORMATS = 4  # kinds that are counted and digested
MIN_SEEDS = 3  # different seeds that a pattern must introduce
MIN_TRUST = 0.8
ROUNDS = 3
ALIKE = 0.5  # share of the size and digits of its pattern's seeds that an identifier must reach

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only where no digit stands before keeps long runs of digits linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SECRET = re.compile(r"""(?i)(?:token|secret|password|passwd|api[_-]?key)["']?\s*+[:=]\s*+["']?+([^\s"']{8,})""")
IDENTIFIER = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*")
WORD = re.compile(r"[^\x20\x09-\x0D]+")

Span = tuple[int, int, int]  # start, end, kind


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ signs so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def seeds(text: str) -> list[Span]:
    """Spans with a known format, by start and kind. Matches that fail a check are dropped, not retried."""
    spans = [(a, b, 0) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((*m.span(), 1))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((*m.span(), 2))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((*m.span(), 3))
    spans += [(*m.span(1), 4) for m in SECRET.finditer(text) if any(c.isdigit() for c in m[1])]
    return sorted(spans)


def contexts(text: str, spans: list[tuple[int, int]]) -> Iterator[str]:
    """The two words before each span, whole; what is joined to the span's front is a word too.

    Inside one long word, a later span only sees what follows the span before it, so
    that the work stays linear.
    """
    words = WORD.finditer(text)
    word, earlier, free = next(words, None), ["", ""], 0
    for a, b in spans:
        while word and word.end() <= a:
            earlier, word = [earlier[1], word[0]], next(words, None)
        if not word or word.start() >= a:
            yield " ".join(earlier).strip()
        elif free > word.start():
            yield text[free:a]
        else:
            yield f"{earlier[1]} {text[word.start():a]}".strip()
        free = max(free, b)


def mentions(text: str, spans: list[Span]) -> list[tuple[int, int, bool, str, str]]:
    """Seeds and other words with digits: start, end, seed or not, two words before, the text itself."""
    found = [(a, b, True) for a, b, _ in spans]
    reach, ahead = 0, 0
    for m in IDENTIFIER.finditer(text):
        while ahead < len(spans) and spans[ahead][0] < m.end():
            reach, ahead = max(reach, spans[ahead][1]), ahead + 1
        if reach <= m.start():
            found.append((*m.span(), False))
    found.sort()
    before = contexts(text, [(a, b) for a, b, _ in found])
    return [(a, b, seed, words.lower(), text[a:b]) for (a, b, seed), words in zip(found, before, strict=True)]


def scanned(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_id``, seed ``spans`` and ``mentions`` of every row."""
    kind = (
        "spans array<struct<start:int,end:int,kind:int>>, "
        "mentions array<struct<start:int,end:int,seed:boolean,pattern:string,instance:string>>"
    )

    @F.pandas_udf(kind)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            spans = [seeds(t or "") for t in texts]
            yield pd.DataFrame(
                {
                    "spans": [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in own] for own in spans],
                    "mentions": [
                        [
                            dict(zip(("start", "end", "seed", "pattern", "instance"), m, strict=True))
                            for m in mentions(t or "", own)
                        ]
                        for t, own in zip(texts, spans, strict=True)
                    ],
                }
            )

    return docs.select("doc_id", F.monotonically_increasing_id().alias("row_id"), scan("text").alias("found")).select(
        "doc_id", "row_id", "found.*"
    )


def size() -> Column:
    """Number of letters and digits in ``instance``."""
    return F.length(F.regexp_replace("instance", r"[^\p{L}0-9]+", ""))


def digit_share() -> Column:
    """Share of digits among the letters and digits of ``instance``."""
    return F.length(F.regexp_replace("instance", "[^0-9]+", "")) / F.greatest(size(), F.lit(1))


def trusted_patterns(mentioned: DataFrame) -> DataFrame:
    """Patterns that mostly introduce personal data, with their ``trust`` and what their seeds look like.

    ``mentioned`` has one row per mention. Each round, a pattern's trust is the
    mean trust of the different identifiers it introduces, and an unknown
    identifier's trust the mean trust of its patterns. Seeds keep trust 1.
    ``seed_size`` is that of a pattern's shortest seed, ``seed_digits`` the mean share
    of digits in its seeds.
    """
    edges = (
        mentioned.where(F.col("pattern") != "")
        .groupBy("pattern", F.xxhash64("instance").alias("instance"))
        .agg(F.max("seed").alias("seed"), F.first(size()).alias("size"), F.first(digit_share()).alias("digits"))
    )
    enough = (
        edges.where("seed")
        .groupBy("pattern")
        .agg(F.count(F.lit(1)).alias("seeds"), F.min("size").alias("seed_size"), F.avg("digits").alias("seed_digits"))
        .where(F.col("seeds") >= MIN_SEEDS)
    )
    edges = edges.join(enough.select("pattern"), "pattern").checkpoint()
    trust = edges.groupBy("pattern").agg(F.avg(F.col("seed").cast("double")).alias("trust"))
    for _ in range(ROUNDS - 1):
        instances = edges.join(trust, "pattern").groupBy("instance").agg(
            F.when(F.max("seed"), 1.0).otherwise(F.avg("trust")).alias("instance_trust")
        )
        trust = edges.join(instances, "instance").groupBy("pattern").agg(F.avg("instance_trust").alias("trust")).checkpoint()
    return trust.where(F.col("trust") >= MIN_TRUST).join(enough.drop("seeds"), "pattern")


def personal_data(docs: DataFrame) -> DataFrame:
    """Per input row: counts of each known format, a digest of these spans, and all spans.

    Spans are ``kind:start:end`` in code points, end exclusive, in order of start
    and kind. Null and empty texts have none. Repeated rows are handled one by one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = scanned(docs).checkpoint()
    mentioned = rows.select("row_id", F.inline("mentions"))
    alike = (size() >= ALIKE * F.col("seed_size")) & (digit_share() >= ALIKE * F.col("seed_digits"))
    more = (
        mentioned.where(~F.col("seed"))
        .join(trusted_patterns(mentioned), "pattern")
        .where(alike)
        .groupBy("row_id")
        .agg(F.collect_set(F.struct("start", "end", F.lit(len(KINDS) - 1).alias("kind"))).alias("more"))
    )

    def listed(spans):
        names = F.array(*map(F.lit, KINDS))
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
        return F.array_join(
            F.transform(
                ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
            ),
            ",",
        )

    both = F.concat("spans", F.coalesce("more", F.array().cast("array<struct<start:int,end:int,kind:int>>")))

    def count(kind):
        # One parameter only: Spark gives a second one the position in the array.
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    formats = F.filter("spans", lambda s: s["kind"] < N_FORMATS)
    return rows.join(more, "row_id", "left").select(
        "doc_id", *map(count, range(N_FORMATS)), F.sha2(listed(formats).cast("binary"), 256).alias("base_sha256"), listed(both).alias("spans")
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
