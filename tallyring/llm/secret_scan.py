"""Finds secrets in texts: fixed patterns plus a character model of random strings.

Fixed patterns catch assignments to credential names, access keys and long runs of
hexadecimal digits. Other strings are judged by two first-order Markov models over
characters, one trained on random strings and one on ordinary identifiers: a string
is a secret if the random model explains it better by a margin per character.
Everything that touches rows is a built-in Spark expression.

Positions are in code points, ends exclusive. Null and empty texts have no spans, an
empty table gives an empty result, and repeated rows get the same spans each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.session import table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
# What each fixed pattern's match (or its captured value) must reach in characters.
LEAST = {"assign": 12, "access": 18, "hex": 16}

# A candidate has 20 or more characters, a digit and a letter among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
MARGIN = 0.5  # natural-log odds per character
TRAIN_ROWS = 20_000
PLACEHOLDER = "[secret]"

SPANS = "array<struct<start:bigint,stop:bigint,rank:int,kind:string>>"


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _find(text: Column, pattern: str, kind: str, rank: int, passes) -> Column:
    """Spans of the matches of ``pattern`` that pass, leftmost first, without overlap.

    The pieces between the matches have known lengths, and so the matches have known
    places.
    """

    def place(parts: Column) -> Column:
        start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))

        def step(seen: Column, part: Column) -> Column:
            begin = seen["at"] + F.length(part["gap"])
            end = begin + F.length(part["hit"])
            span = F.struct(begin.alias("start"), end.alias("stop"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"))
            kept = F.when(passes(part["hit"]), F.array(span)).otherwise(F.array().cast(SPANS))
            return F.struct(end.alias("at"), F.concat(seen["spans"], kept).alias("spans"))

        return F.aggregate(parts, start, step, lambda seen: seen["spans"])

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
    parts = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    return _bound(parts, place)


def fixed_spans(text: Column) -> Column:
    """Spans found by the fixed patterns, as an array of (start, stop, rank, kind)."""
    none = F.array().cast(SPANS)

    def assigned(hit: Column) -> Column:
        return F.length(F.regexp_extract(hit, ASSIGN, 1)) >= LEAST["assign"]

    long_hex = f"(?<![0-9a-f])[0-9a-f]{{{LEAST['hex']},}}"
    return F.concat(
        F.when(text.rlike(ASSIGN), _find(text, ASSIGN, "assign", 0, assigned)).otherwise(none),
        F.when(
            text.contains("AKIA"), _find(text, ACCESS, "access", 1, lambda hit: F.length(hit) >= LEAST["access"])
        ).otherwise(none),
        F.when(text.rlike(long_hex), _find(text, long_hex, "hex", 2, lambda hit: F.lit(True))).otherwise(none),
    )


def _ordinal(char: Column) -> Column:
    """Class of a character in the models: printable ASCII, 0 for anything else."""
    return F.when(F.ascii(char).between(33, 126), F.ascii(char) - 32).otherwise(0)


def _pairs(string: Column) -> Column:
    """Codes of the adjacent character pairs of a string, its start included."""
    chars = F.split(string, "")
    return _bound(
        F.transform(chars, _ordinal),
        lambda codes: F.transform(codes, lambda code, at: F.coalesce(F.get(codes, at - 1), F.lit(0)) * 95 + code),
    )


def labelled_strings(docs: DataFrame, text_col: str = "text", limit: int = TRAIN_ROWS) -> DataFrame:
    """Training samples taken from the texts themselves: (string, is_random).

    Values that a fixed pattern gives away are random strings. Ordinary identifiers are
    words, alone and joined in the ways that code joins them. At most ``limit`` texts of
    each kind are read; the models have a fixed number of values, so more add nothing.
    """
    text = F.col(text_col)
    secret = F.regexp_extract(text, ASSIGN, 1)
    random = docs.where(text.rlike(ASSIGN)).limit(limit).select(secret.alias("string")).where(F.length("string") >= LEAST["assign"])
    words = F.slice(F.regexp_extract_all(text, F.lit("[A-Za-z]{3,}"), F.lit(0)), 1, 60)
    words = docs.where(text.isNotNull()).limit(limit // 10).select(words.alias("words")).where(F.size("words") > 3)
    joined = F.array(
        F.array_join("words", "_"), F.array_join("words", "-"), F.array_join("words", "/"),
        F.array_join(F.transform("words", F.initcap), ""), F.array_join(F.transform("words", F.upper), "_"),
        F.array_join(F.transform("words", lambda word, at: F.concat(word, (at * 7 % 100).cast("string"))), "_"),
    )
    ordinary = words.select(F.explode(joined).alias("string"))
    return random.withColumn("is_random", F.lit(True)).unionByName(ordinary.withColumn("is_random", F.lit(False)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each character pair (95 x 95 values)."""
    pairs = samples.select("is_random", F.explode(_pairs(F.col("string"))).alias("pair"))
    counts = {(row["is_random"], row["pair"]): row["count"] for row in pairs.groupBy("is_random", "pair").count().collect()}
    ratios = []
    follows = {
        (kind, first): sum(counts.get((kind, first * 95 + then), 0) for then in range(95)) for kind in (True, False) for first in range(95)
    }
    for first, then in ((first, then) for first in range(95) for then in range(95)):
        random, ordinary = (
            (counts.get((kind, first * 95 + then), 0) + 0.5) / (follows[kind, first] + 0.5 * 95) for kind in (True, False)
        )
        ratios.append(math.log(random / ordinary))
    return ratios


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """All secrets of a text: the fixed patterns' spans, then the model's (kind ``random``).

    The model adds no span that those of the fixed patterns cover from end to end.
    """
    table_of_ratios = F.lit(ratios)

    def random(hit: Column) -> Column:
        odds = F.aggregate(_pairs(hit), F.lit(0.0), lambda total, pair: total + F.get(table_of_ratios, pair))
        return odds > MARGIN * F.length(hit)

    def with_model(fixed: Column) -> Column:
        found = F.when(text.rlike(CANDIDATE), _find(text, CANDIDATE, "random", 3, random)).otherwise(F.array().cast(SPANS))

        def covered(new: Column) -> Column:
            """Whether the fixed spans, in order of their starts, reach over the new one without a gap."""
            reach = F.aggregate(
                F.sort_array(fixed), new["start"],
                lambda at, old: F.when(old["start"] <= at, F.greatest(at, old["stop"])).otherwise(at),
            )
            return reach >= new["stop"]

        return F.concat(fixed, F.filter(found, lambda new: ~covered(new)))

    return F.sort_array(_bound(fixed_spans(text), with_model))


def scan(docs: DataFrame, text_col: str = "text", samples: DataFrame | None = None) -> DataFrame:
    """Add ``spans`` to ``docs``; ``samples`` (string, is_random) trains the models.

    Without samples they come from the texts (see ``labelled_strings``).
    """
    ratios = train(samples if samples is not None else labelled_strings(docs, text_col))
    return docs.withColumn("spans", secret_spans(F.coalesce(F.col(text_col), F.lit("")), ratios))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by PLACEHOLDER."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))

    def step(seen: Column, span: Column) -> Column:
        gap = F.substring(text, (seen["at"] + 1).cast("int"), (span["start"] - seen["at"]).cast("int"))
        cut = F.concat(seen["text"], gap, F.lit(PLACEHOLDER))
        return F.struct(
            F.greatest(seen["at"], span["stop"]).alias("at"),
            F.when(span["start"] >= seen["at"], cut).otherwise(seen["text"]).alias("text"),
        )

    rest = lambda seen: F.concat(seen["text"], F.substring(text, (seen["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["stop"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the fixed kinds, their digest, and all spans."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda span: span["rank"] < 3)
    return scan(docs).select(
        "doc_id", count("assign"), count("access"), count("hex"), count("random"),
        F.sha2(_joined(fixed), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
    )
