"""Word-level operators over line tables.

``word_rows`` turns a line table into one row per word occurrence; everything
else aggregates those rows. Every function takes and returns DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyring.functions.text import fold_case, line_words, split_words, strip_leading_bom
from tallyring.operators.counts import count_by_key, sort_by_key, tasks_for

COMMON_WORDS = 500  # words whose pairs with one another are counted in every task
WORD_GROUPS = 64  # groups of the other words; each is a task
STRETCH_LINES = 2_000  # lines of a file whose words are counted in the same task
TASK_LINES = 100_000  # lines of a task
WORD_TASK_LINES = 25_000  # lines for each task that has all counts of its words, to leave room for a join


def word_rows(
    lines: DataFrame,
    keep: Sequence[str] = (),
    value: str = "value",
    line_no: str | None = "line_no",
) -> DataFrame:
    """One row per case-folded word occurrence: ``keep`` columns plus ``word``.

    With ``line_no`` given, a BOM opening line 1 of a file is dropped first.
    NULL text gives no rows.
    """
    arr = line_words(value, line_no) if line_no else line_words(value, F.lit(0))
    return lines.select(*keep, F.explode(arr).alias("word"))


def word_arrays(lines: DataFrame, keep: Sequence[str] = (), value: str = "value", line_no: str = "line_no") -> DataFrame:
    """``keep`` columns plus ``words``, the array of case-folded words of each line."""
    return lines.select(*keep, line_words(value, line_no).alias("words"))


def surface_rows(lines: DataFrame, keep: Sequence[str] = (), value: str = "value", line_no: str = "line_no") -> DataFrame:
    """One row per word occurrence as written (no case folding)."""
    v = F.when(F.col(line_no) == 1, strip_leading_bom(value)).otherwise(F.col(value))
    return lines.select(*keep, F.explode(split_words(v)).alias("form"))


def count_words(lines: DataFrame, value: str = "value", line_no: str | None = "line_no") -> DataFrame:
    """``word, cnt`` in word order (ascending UTF-8 byte order)."""
    return sort_by_key(count_by_key(word_rows(lines, value=value, line_no=line_no), "word"), "word")


def file_word_counts(lines: DataFrame, by_word: bool = False) -> DataFrame:
    """``path, word, cnt`` for ``line_id, path, line_no, value`` rows; equal rows are copies and count once.

    Neighbouring lines of a file go to the same task, so that most of a file's words are
    summed before they are shuffled; long files are split. A task gets no more lines when the table grows.
    With ``by_word``, all counts of a word are in the same task.
    """
    tasks = tasks_for(lines, TASK_LINES)
    lines = lines.select("line_id", "path", "line_no", "value", F.floor(F.col("line_no") / STRETCH_LINES).alias("stretch"))
    together = lines.repartition(tasks, "path", "stretch").distinct()
    parts = count_by_key(word_rows(together, keep=["path", "stretch"]), ["path", "stretch", "word"])
    dealt = parts.repartition(tasks_for(lines, WORD_TASK_LINES), "word") if by_word else parts.repartition(tasks, "path", "word")
    return dealt.groupBy("path", "word").agg(F.sum("cnt").alias("cnt"))


def with_document_frequency(counts: DataFrame) -> DataFrame:
    """``path, word, cnt`` rows plus ``df``, the number of files that have the word.

    Where all counts of a word are in the same task, nothing is shuffled for this. Both sides of
    the join read ``cnt``, so that Spark makes the counts' own shuffle only once.
    """
    return counts.join(counts.groupBy("word").agg(F.count("cnt").alias("df")), "word")


def bigrams(lines: DataFrame, value: str = "value", line_no: str = "line_no") -> DataFrame:
    """``first, second, cnt``: adjacent word pairs within a line."""
    w = line_words(value, line_no)
    n = F.size(w)
    pairs = F.when(
        n >= 2, F.arrays_zip(F.slice(w, 1, n - 1).alias("first"), F.slice(w, 2, n - 1).alias("second"))
    )
    exploded = lines.select(F.explode(pairs).alias("p")).select("p.first", "p.second")
    return exploded.groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt"))


def cooccurring_pairs(lines: DataFrame, value: str = "value", line_no: str = "line_no") -> DataFrame:
    """``w1, w2, lines``: lines holding both words, for every pair w1 < w2.

    Pairs of two common words are few but frequent: each task counts them before their
    shuffle. Every other pair belongs to its rarer word (of two rare ones, the first). Rare
    words are dealt out in groups, and a line goes once to each group that it has words of,
    so that its pairs are formed and counted where they stay and are never shuffled.
    """
    per_line = lines.select(F.array_sort(F.array_distinct(line_words(value, line_no))).alias("ws")).filter(F.size("ws") >= 2)
    frequency = count_by_key(per_line.select(F.explode("ws").alias("word")), "word")
    common = [row.word for row in frequency.orderBy(F.col("cnt").desc(), "word").limit(COMMON_WORDS).collect()]
    split = per_line.select(
        F.filter("ws", lambda w: w.isin(common)).alias("common"), F.filter("ws", lambda w: ~w.isin(common)).alias("rare")
    )

    firsts = split.select("common", F.posexplode("common").alias("i", "w1"))
    among_common = firsts.select("w1", F.explode(F.slice("common", F.col("i") + 2, F.size("common"))).alias("w2"))
    among_common = among_common.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("lines"))

    def group(word: Column) -> Column:
        return F.pmod(F.hash(word), F.lit(WORD_GROUPS))

    dealt = split.select("common", "rare", F.explode(F.array_distinct(F.transform("rare", group))).alias("group"))
    dealt = dealt.withColumn("in_group", F.filter("rare", lambda w: group(w) == F.col("group")))
    later = F.filter("rare", lambda w: w > F.col("in_group")[0])
    # As text, words take half the room that they take in arrays.
    texts = [F.array_join(words, " ").alias(name) for name, words in (("own", "in_group"), ("common", "common"), ("later", later))]
    dealt = dealt.select("group", *texts).repartitionById(WORD_GROUPS, F.col("group"))
    dealt = dealt.select("group", *[split_words(name).alias(name) for name in ("own", "common", "later")])
    owned = dealt.select("group", "common", "later", F.explode("own").alias("word"))
    # ``later`` is in order and lacks only the group's first word, which all of it follows.
    others = F.concat("common", F.slice("later", F.array_position("later", F.col("word")).cast("int") + 1, F.size("later")))
    pairs = owned.select("group", "word", F.explode(others).alias("other"))
    pairs = pairs.select("group", F.least("word", "other").alias("w1"), F.greatest("word", "other").alias("w2"))
    with_rare = pairs.groupBy("group", "w1", "w2").agg(F.count(F.lit(1)).alias("lines"))
    return among_common.unionByName(with_rare.drop("group"))
