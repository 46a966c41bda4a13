"""The longest phrases that recur across lines, whatever their length.

A phrase can only recur if both the phrase without its last word and the one without its
first word do. So phrases grow by one word at a time, and only the places where a phrase
recurs go on to the next length. There are as many steps as the longest of them has words.

In a large text nearly every word recurs, and so do most pairs of words: to look up their
places would move the whole text several times and rule out little. Phrases of up to four
words are therefore counted as text, each once a line, and growth starts from the few places
where four words recur.

A phrase is named by a number that is stored with it, not by a hash, so that different
phrases never share a name and longer ones are not shuffled as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyring.operators.counts import count_by_key, tasks_for
from tallyring.operators.words import TASK_LINES, word_arrays
from tallyring.session import new_run_dir
from tallyring.sources.stored import read_if_stored, write_version

LEAST_LINES = 5
COUNTED_WORDS = 4  # words of the longest phrases that are counted as text


def _phrases(size: int) -> Column:
    """The phrases of ``size`` words in ``words``, in the order of their places."""
    starts = F.when(F.size("words") >= size, F.sequence(F.lit(0), F.size("words") - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.concat_ws(" ", *[F.get("words", at + i) for i in range(size)]))


def _short_phrases(lines: DataFrame, least_lines: int) -> DataFrame:
    """``name, phrase, words, lines``: the phrases of up to ``COUNTED_WORDS`` words that recur."""
    once = lines.repartition(tasks_for(lines, TASK_LINES), "line_id").distinct()
    in_line = F.array_distinct(F.concat(*[_phrases(size) for size in range(2, COUNTED_WORDS + 1)]))
    counted = count_by_key(word_arrays(once).select(F.explode(in_line).alias("phrase")), "phrase", "lines")
    words = F.size(F.split("phrase", " ")).cast("long").alias("words")
    return counted.where(F.col("lines") >= least_lines).select(F.monotonically_increasing_id().alias("name"), "phrase", words, "lines")


def _neighbours(places: DataFrame) -> DataFrame:
    """``line_id, at, head, tail``: the phrases that begin at a word and at the next one."""
    in_line = Window.partitionBy("line_id").orderBy("at")
    follows = F.lead("at").over(in_line) == F.col("at") + 1
    pairs = places.select("line_id", "at", F.col("name").alias("head"), F.when(follows, F.lead("name").over(in_line)).alias("tail"))
    return pairs.where("tail is not null")


def _longer_phrases(neighbours: DataFrame, least_lines: int) -> DataFrame:
    """``name, head, tail, line_id, at, lines``: what recurs of the phrases one word longer, and the first place of each."""
    first = F.min(F.struct("line_id", "at")).alias("first")
    counted = neighbours.groupBy("head", "tail").agg(first, F.count_distinct("line_id").alias("lines"))
    return counted.where(F.col("lines") >= least_lines).select(F.monotonically_increasing_id().alias("name"), "head", "tail", "first.*", "lines")


def repeated_phrases(lines: DataFrame, least_lines: int = LEAST_LINES) -> DataFrame:
    """``phrase, words, lines`` for ``line_id, line_no, value`` rows; rows that share ``line_id`` are copies and count once.

    A phrase is two or more case-folded words that follow one another in a line. It recurs if
    at least ``least_lines`` lines contain it, and is left out if a longer one that recurs contains it.
    """
    lines, run = lines.select("line_id", "line_no", "value"), new_run_dir(lines.sparkSession, "repeated-phrases")
    short = write_version(_short_phrases(lines, least_lines), f"{run}/short")
    parts = F.array(*[F.expr(f"substring_index(phrase, ' ', {count})") for count in ("words - 1", "1 - words")])
    inside = short.where("words > 2").select(F.explode(parts).alias("phrase"))
    known, size = short.where(F.col("words") == COUNTED_WORDS), COUNTED_WORDS

    # Copies of lines are dropped after the join, when few places are left.
    places = word_arrays(lines, keep=["line_id"]).select("line_id", F.posexplode(_phrases(size)).alias("at", "phrase"))
    places = places.join(known, "phrase").select("line_id", "at", "name").repartition("line_id").distinct()
    while not known.isEmpty():
        neighbours = write_version(_neighbours(places), f"{run}/neighbours")
        longer = write_version(_longer_phrases(neighbours, least_lines), f"{run}/longer")
        longest = known.join(longer.select(F.explode(F.array("head", "tail")).alias("name")), "name", "left_anti")
        if size == COUNTED_WORDS:
            short = short.where(F.col("words") < size).unionByName(write_version(longest, f"{run}/longest-short"))
        else:
            longest.select("line_id", "at", F.lit(size).cast("long").alias("words"), "lines").write.mode("append").parquet(f"{run}/longest")
        places = neighbours.join(longer.select("head", "tail", "name"), ["head", "tail"]).select("line_id", "at", "name")
        known, size = longer, size + 1

    found = short.join(inside, "phrase", "left_anti").select("phrase", "words", "lines")
    long = read_if_stored(lines.sparkSession, f"{run}/longest")
    if long is None:
        return found
    texts = word_arrays(lines, keep=["line_id"]).withColumnRenamed("words", "text").join(long, "line_id")
    phrase = F.array_join(F.slice("text", F.col("at") + 1, F.col("words").cast("int")), " ").alias("phrase")
    return found.unionByName(texts.select(phrase, "words", "lines").distinct())
