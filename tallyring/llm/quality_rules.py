"""Quality rules combined by weak supervision.

Every rule votes "good" (1), "bad" (-1) or abstains (0). Expectation-maximisation
over how often each combination of votes occurs estimates how reliable each rule
is, without labels; a text is kept if its posterior probability of being good is
at least one half. Everything that touches rows is a built-in Spark expression.

Null and empty texts have no words and are rejected by the fixed minimum. An empty
table gives an empty result. Repeated rows are judged alike, one by one.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.session import new_run_dir, table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
EM_STEPS = 50
# First guess of how texts vote: how often good texts get each vote, how often texts
# that are bad in the way a rule looks for get it from that rule, and from the others.
# Abstentions are no evidence.
GOOD, BAD, OTHER = {-1: 0.002, 1: 0.998}, {-1: 0.95, 1: 0.05}, {-1: 0.1, 1: 0.9}
BELIEF_SHARE = 0.002  # what the first guess keeps weighing, as a share of all rows

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_shouts", "n_lines")


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in five-word windows that occur twice or more."""
    size = F.size(words)

    def covered(keys: Column) -> Column:
        ordered = F.sort_array(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))

        def spread(pairs: Column) -> Column:
            def repeated(pair: Column, at: Column) -> Column:
                return F.coalesce(F.get(pairs, at - 1)["key"] == pair["key"], F.lit(False)) | F.coalesce(
                    F.get(pairs, at + 1)["key"] == pair["key"], F.lit(False)
                )

            places = F.sort_array(F.transform(F.filter(pairs, repeated), lambda pair: pair["at"]))
            start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
            return F.aggregate(
                places,
                start,
                lambda seen, at: F.struct(
                    at.alias("last"), (seen["total"] + F.least(at - seen["last"], F.lit(WINDOW))).alias("total")
                ),
                lambda seen: seen["total"],
            )

        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(_bound(ordered, spread))

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1)),
            lambda first, at: F.xxhash64(first, *(F.get(hashes, at + step) for step in range(1, WINDOW))),
        )

    keys = _bound(F.transform(words, lambda word: F.xxhash64(word)), windows)
    return F.when(size < WINDOW + 1, F.lit(0)).otherwise(_bound(keys, covered)).cast("long")


def measure(text: Column) -> Column:
    """The counts that the rules judge, as one struct (see COUNTS)."""
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            _bound(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
            F.length(F.regexp_replace(text, r"[^!?]+", "")).cast("long").alias("n_shouts"),
            F.size(lines).cast("long").alias("n_lines"),
        )

    return _bound(F.filter(F.split(text, SPACES, -1), lambda word: word != ""), counts)


def votes(counts: Column) -> list[Column]:
    """One vote per rule: 1 good, -1 bad, 0 abstains.

    Repeated lines count as a share of the text's lines, as long texts repeat some short
    ones. One or two of them are never bad, however short the text.
    """

    def rule(value: Column, good: float, bad: float) -> Column:
        return F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)

    words = F.greatest(counts["n_words"], F.lit(1))
    length = counts["word_chars"] / words
    repeated = counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1))
    return [
        rule(counts["n_symbols"] / words, 0.02, 0.10),
        rule(counts["n_repeat_words"] / words, 0.05, 0.20),
        rule(counts["n_capitals"] / F.greatest(counts["word_chars"], F.lit(1)), 0.08, 0.20),
        rule(counts["n_shouts"] / words, 0.02, 0.10),
        F.when(repeated <= 0.05, 1).when((repeated >= 0.20) & (counts["n_dup_lines"] > 2), -1).otherwise(0),
        F.when((length < 2) | (length > 14), -1).when(length.between(3, 10), 1).otherwise(0),
    ]


def _share(held: list, kind: int, rule: int, belief: float, guess: dict[int, float]) -> dict[int, float]:
    """How often texts of one kind get each vote from one rule when it votes."""
    cast = {vote: sum(parts[kind] for pattern, parts in held if pattern[rule] == vote) for vote in guess}
    return {vote: (cast[vote] + belief * guess[vote]) / (sum(cast.values()) + belief) for vote in guess}


def fit_votes(patterns: Sequence[tuple[Sequence[int], int]], rules: int, steps: int = EM_STEPS) -> list[float]:
    """Posterior probability of "good" for every combination of votes, in ``_code`` order.

    A text is good, or bad in one of as many ways as there are rules: bad texts mostly
    break one rule and pass the others. Expectation-maximisation over the counts in
    ``patterns`` estimates how common each kind is and how it votes.
    """
    guesses = [[GOOD] * rules] + [[BAD if at == kind else OTHER for at in range(rules)] for kind in range(rules)]
    shares = [0.9] + [0.1 / rules] * rules
    chances, belief = guesses, BELIEF_SHARE * sum(count for _, count in patterns) + 1

    def kinds(pattern: Sequence[int]) -> list[float]:
        each = [s * math.prod(c[v] for c, v in zip(chance, pattern) if v) for s, chance in zip(shares, chances)]
        return [value / sum(each) for value in each]

    for _ in range(steps):
        held = [(pattern, [count * part for part in kinds(pattern)]) for pattern, count in patterns]
        sums = [sum(parts[kind] for _, parts in held) for kind in range(rules + 1)]
        shares = [(value + belief) / (sum(sums) + belief * (rules + 1)) for value in sums]
        chances = [
            [_share(held, kind, at, belief, guess[at]) for at in range(rules)] for kind, guess in enumerate(guesses)
        ]
    return [kinds(pattern)[0] for pattern in itertools.product((-1, 0, 1), repeat=rules)]


def _code(found: Sequence[Column]) -> Column:
    """Place of a combination of votes in the list that ``fit_votes`` returns."""
    code = F.lit(0)
    for vote in found:
        code = code * 3 + vote + 1
    return code


def judge(measured: DataFrame, counts: str = "counts") -> DataFrame:
    """Add ``base_failed``, ``p_good`` and ``kept`` to a stored table with a ``measure`` column.

    The rules' reliabilities come from all rows. What reaches the driver is one count
    per combination of votes: at most three to the number of rules, however many rows.
    """
    found = votes(F.col(counts))
    rows = measured.groupBy(F.array(*found).alias("votes")).count().collect()
    posteriors = fit_votes(sorted((tuple(row["votes"]), row["count"]) for row in rows), len(found))
    words, repeats = F.col(counts)["n_words"], F.col(counts)["n_repeat_words"]
    failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("p_good", F.get(F.lit(posteriors), _code(found)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
    )


def rule_verdicts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``counts``, ``base_failed``, ``p_good`` and ``kept``.

    The counts are taken twice, for the fit and for the verdict, as storing them with
    the texts would double the disk used. Columns of ``docs`` named like the added ones
    are replaced.
    """
    return judge(docs.withColumn("counts", measure(F.col(text_col))))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    docs = table(spark, tables_dir, "documents")
    path = new_run_dir(spark, "quality-rules")
    docs.select("doc_id", measure(F.col("text")).alias("counts")).write.parquet(path)
    verdicts = judge(spark.read.parquet(path))
    return verdicts.select(
        "doc_id", *(F.col("counts")[name].alias(name) for name in COUNTS[:5]), "base_failed", "p_good", "kept"
    )
