"""Word-counting jobs over the ``text_lines`` table.

Every job first keeps one row per ``line_id`` (redelivered copies count once),
projecting only the columns it needs so the de-duplicating shuffle stays narrow.
Words are the case-folded runs between space, tab, LF, CR and form feed; a BOM
opening line 1 of a file is not part of a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.functions.text import char_length, line_words, split_words
from tallyring.functions.timefn import utc_date
from tallyring.operators.counts import count_by_key, sort_by_key, tasks_for, top_k, top_k_per_group
from tallyring.operators.words import bigrams, cooccurring_pairs, file_word_counts, surface_rows, with_document_frequency, word_rows
from tallyring.session import table
from tallyring.sources.lines import distinct_lines

TRACKED_WORDS = 20_000  # words that a sketch of frequent words tracks
TASK_COUNTS = 500_000  # word counts of files that a task ranks


def text_lines(spark: SparkSession, tables: str, columns: list[str]) -> DataFrame:
    """The de-duplicated ``text_lines`` table with ``line_id`` plus ``columns``."""
    return distinct_lines(table(spark, tables, "text_lines"), columns)


def _words(spark: SparkSession, tables: str, keep: list[str] = ()) -> DataFrame:
    lines = text_lines(spark, tables, [*keep, "line_no", "value"])
    return word_rows(lines, keep=list(keep))


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """``word, cnt`` over all text lines, in word order (UTF-8 byte order)."""
    return sort_by_key(count_by_key(_words(spark, tables), "word"), "word")


# DuckDB's lower() maps dotted capital I to plain i and never writes a final
# sigma; the test SQL spells out both rules of Unicode full lower-casing. A capital
# sigma is final when a cased letter precedes it and none follows it, skipping
# case-ignorable characters (apostrophes, periods, colons, marks, format
# characters, modifiers) on either side.
_CASE_IGNORABLE = (
    "[''.:\\x{B7}\\x{387}\\x{55F}\\x{5F4}\\x{2018}\\x{2019}\\x{2024}\\x{2027}"
    "\\x{FE13}\\x{FE52}\\x{FE55}\\x{FF07}\\x{FF0E}\\x{FF1A}"
    "\\p{Mn}\\p{Me}\\p{Cf}\\p{Lm}\\p{Sk}]"
)
_CASED = "[\\p{Lu}\\p{Ll}\\p{Lt}]"
# A sigma followed by a cased letter is not final (three passes cover runs of sigmas).
_NOT_FINAL = "regexp_replace({y}, chr(931) || '(" + _CASE_IGNORABLE + "*" + _CASED + ")', chr(963) || '\\1', 'g')"
_FINAL = "regexp_replace({y}, '(" + _CASED + _CASE_IGNORABLE + "*)' || chr(931), '\\1' || chr(962), 'g')"


def duck_fold(x: str) -> str:
    """DuckDB expression: Unicode full lower-casing of the SQL expression ``x``."""
    y = f"replace({x}, chr(304), 'i' || chr(775))"
    for _ in range(3):
        y = _NOT_FINAL.replace("{y}", y)
    return "lower(" + _FINAL.replace("{y}", y) + ")"

# DuckDB: the de-duplicated lines and their case-folded words, one row per word.
DUCKDB_WORD_ROWS = """
SELECT line_id, path, line_no, landed_at, {fold} AS word
FROM (
  SELECT *, unnest(regexp_extract_all(
           CASE WHEN line_no = 1 THEN regexp_replace(value, '^' || chr(65279), '') ELSE value END,
           '[^ \\t\\n\\r\\f]+')) AS w
  FROM (SELECT DISTINCT ON (line_id) * FROM text_lines)
)
""".replace("{fold}", duck_fold("w"))

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt FROM ({DUCKDB_WORD_ROWS}) GROUP BY 1 ORDER BY 1
"""


def top_words(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """``rank, word, cnt``: the ``k`` most frequent words, ties by word."""
    counts = count_by_key(_words(spark, tables), "word")
    ranked = top_k(counts, [F.col("cnt").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "word", "cnt")


def word_count_by_file(spark: SparkSession, tables: str, by_word: bool = False) -> DataFrame:
    """``path, word, cnt``: word counts of each source file; with ``by_word``, those of a word are in the same task."""
    return file_word_counts(table(spark, tables, "text_lines"), by_word)


def document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """``word, files``: number of distinct files holding each word."""
    # Copies of a line hold no other words, so lines need not be made distinct first.
    per_file = word_rows(table(spark, tables, "text_lines"), keep=["path"]).distinct()
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"))


def inverted_index(spark: SparkSession, tables: str) -> DataFrame:
    """``word, paths, lines``: sorted files holding each word and its line count."""
    lines = text_lines(spark, tables, ["path", "line_no", "value"])
    per_line = lines.select("path", F.explode(F.array_distinct(line_words("value", "line_no"))).alias("word"))
    # Per (word, path) first, so the final collect sees one row per file, not per line.
    per_file = count_by_key(per_line, ["word", "path"], "lines")
    return per_file.groupBy("word").agg(
        F.sort_array(F.collect_list("path")).alias("paths"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def tfidf_top_terms(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """``path, rank, word, tfidf``: the ``k`` highest tf-idf words of each file.

    tf = occurrences in the file / words in the file; df = files holding the word;
    tfidf = tf * ln(N / df) with N the number of files that have words.
    """
    # Per-file counts feed two aggregates and the scores: compute them once and
    # cut the lineage (a checkpoint in the shared folder) instead of re-reading
    # and re-tokenizing the lines for each use.
    per_file = with_document_frequency(word_count_by_file(spark, tables, by_word=True)).checkpoint()
    file_words = per_file.groupBy("path").agg(F.sum("cnt").alias("file_words"))
    n_files = file_words.select(F.count(F.lit(1))).scalar()
    # As many tasks as the counts need, so that none holds more of them when the text grows.
    tasks = tasks_for(per_file, TASK_COUNTS)
    scored = (
        per_file.repartition(tasks, "path")
        .join(file_words.repartition(tasks, "path"), "path")
        .select(
            "path",
            "word",
            (F.col("cnt") / F.col("file_words") * F.log(n_files / F.col("df"))).alias("tfidf"),
        )
    )
    ranked = top_k_per_group(scored, ["path"], [F.col("tfidf").desc(), F.col("word").asc()], k)
    return ranked.select("path", F.col("rank").cast("int"), "word", "tfidf")


def top_words_per_file(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """``path, rank, word, cnt``: the ``k`` most frequent words of each file."""
    per_file = word_count_by_file(spark, tables)
    ranked = top_k_per_group(per_file, ["path"], [F.col("cnt").desc(), F.col("word").asc()], k)
    return ranked.select("path", F.col("rank").cast("int"), "word", "cnt")


def bigram_count(spark: SparkSession, tables: str) -> DataFrame:
    """``first, second, cnt``: adjacent word pairs within lines."""
    return bigrams(text_lines(spark, tables, ["line_no", "value"]))


def word_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """``w1, w2, lines``: number of lines holding both of two different words."""
    return cooccurring_pairs(text_lines(spark, tables, ["line_no", "value"]))


def word_length_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """``length, words, occurrences`` by word length in code points."""
    counts = count_by_key(_words(spark, tables), "word")
    return counts.groupBy(char_length("word").cast("int").alias("length")).agg(
        F.count(F.lit(1)).alias("words"), F.sum("cnt").cast("bigint").alias("occurrences")
    )


def case_variants(spark: SparkSession, tables: str) -> DataFrame:
    """``word, forms, occurrences, top_form`` for words written in several cases."""
    lines = text_lines(spark, tables, ["line_no", "value"])
    forms = count_by_key(surface_rows(lines), "form")
    grouped = forms.groupBy(F.lower("form").alias("word")).agg(
        F.count(F.lit(1)).alias("forms"),
        F.sum("cnt").cast("bigint").alias("occurrences"),
        F.min_by("form", F.struct((-F.col("cnt")).alias("neg"), F.col("form"))).alias("top_form"),
    )
    return grouped.filter(F.col("forms") >= 2)


def vocabulary_first_seen(spark: SparkSession, tables: str) -> DataFrame:
    """``day, words, new_words``: distinct words per UTC landing day, and those seen first that day."""
    lines = table(spark, tables, "text_lines").withColumn("day", utc_date("landed_at"))
    per_day = word_rows(lines, keep=["day"])  # copies of a line bring no new word
    # Used twice below: computed once, lineage cut.
    word_days = per_day.select("word", "day").distinct().checkpoint()
    words = word_days.groupBy("day").agg(F.count(F.lit(1)).alias("words"))
    firsts = word_days.groupBy("word").agg(F.min("day").alias("day"))
    new = firsts.groupBy("day").agg(F.count(F.lit(1)).alias("new_words"))
    return words.join(new, "day", "left").select(
        "day", "words", F.coalesce("new_words", F.lit(0)).cast("bigint").alias("new_words")
    )


def line_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per file: lines, NULL lines, blank lines, words, longest line and latest landing."""
    n_words = F.when(F.col("value").isNotNull(), F.size(split_words("value")))
    measured = table(spark, tables, "text_lines").select(
        "line_id", "path", "landed_at", n_words.alias("words"), char_length("value").alias("chars")
    )
    return measured.distinct().groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("words").isNull()).alias("null_lines"),
        F.count_if(F.col("words") == 0).alias("blank_lines"),
        F.coalesce(F.sum("words"), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.max("chars"), F.lit(0)).cast("bigint").alias("max_chars"),
        F.max("landed_at").alias("last_landed"),
    )


def duplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """``value, lines, files``: non-empty line texts held by two or more line ids."""
    lines = text_lines(spark, tables, ["path", "value"]).filter(
        F.col("value").isNotNull() & (F.col("value") != "")
    )
    per_file = lines.groupBy("value", "path").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("value")
        .agg(F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("files"))
        .filter(F.col("lines") >= 2)
    )


def encode_lines_utf8(spark: SparkSession, tables: str) -> DataFrame:
    """``line_id, bytes``: the UTF-8 bytes of every line, every character kept."""
    lines = text_lines(spark, tables, ["value"])
    return lines.select("line_id", F.encode("value", "UTF-8").alias("bytes"))


def approx_distinct_words(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """``distinct_words``: HyperLogLog++ estimate of the number of distinct words."""
    return word_rows(table(spark, tables, "text_lines")).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")
    )


def approx_line_length_quantiles(
    spark: SparkSession, tables: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """``q, chars``: approximate quantiles of line length in code points (rank error 1e-4)."""
    lines = table(spark, tables, "text_lines").select("line_id", char_length("value").alias("chars")).distinct()
    est = lines.agg(F.percentile_approx("chars", list(qs), 10000).alias("v"))
    zipped = est.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("chars"))).alias("z"))
    return zipped.select(F.col("z.q").cast("double").alias("q"), F.col("z.chars").cast("bigint").alias("chars"))


def approx_top_words(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """``word, est``: the ``k`` most frequent words with estimated counts, in one pass.

    Each task keeps a sketch of at most TRACKED_WORDS words instead of counting them all.
    Estimates err by less than 0.0002 of all words.
    """
    best = _words(spark, tables).agg(F.expr(f"approx_top_k(word, {k}, {TRACKED_WORDS})").alias("best"))
    return best.select(F.explode("best").alias("best")).select(F.col("best.item").alias("word"), F.col("best.count").alias("est"))


# DuckDB test SQL for the exact word jobs. Each states the job's result over the
# raw tables, independently of the Spark code above.

_COUNTS = f"(SELECT word, count(*) AS cnt FROM ({DUCKDB_WORD_ROWS}) GROUP BY 1)"
_FILE_COUNTS = f"(SELECT path, word, count(*) AS cnt FROM ({DUCKDB_WORD_ROWS}) GROUP BY 1, 2)"
# DuckDB: one row per de-duplicated line with its array of case-folded words.
DUCKDB_LINE_WORDS = """
SELECT line_id, list_transform(regexp_extract_all(
         CASE WHEN line_no = 1 THEN regexp_replace(value, '^' || chr(65279), '') ELSE value END,
         '[^ \\t\\n\\r\\f]+'), lambda w: {fold}) AS ws
FROM (SELECT DISTINCT ON (line_id) * FROM text_lines)
WHERE value IS NOT NULL
""".replace("{fold}", duck_fold("w"))

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM {_COUNTS} QUALIFY rank <= 100
"""

WORD_COUNT_BY_FILE_SQL = f"SELECT path, word, cnt FROM {_FILE_COUNTS}"

DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT path) AS files FROM ({DUCKDB_WORD_ROWS}) GROUP BY 1
"""

INVERTED_INDEX_SQL = f"""
SELECT word, list_sort(list(DISTINCT path)) AS paths, count(DISTINCT line_id) AS lines
FROM ({DUCKDB_WORD_ROWS}) GROUP BY 1
"""

TFIDF_TOP_TERMS_SQL = f"""
WITH f AS {_FILE_COUNTS},
     t AS (SELECT path, sum(cnt) AS n FROM f GROUP BY 1),
     d AS (SELECT word, count(*) AS df FROM f GROUP BY 1),
     s AS (SELECT f.path, f.word,
                  f.cnt / t.n * ln((SELECT count(*) FROM t) / d.df) AS tfidf
           FROM f JOIN t USING (path) JOIN d USING (word))
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY tfidf DESC, word) AS INTEGER) AS rank,
       word, tfidf
FROM s QUALIFY rank <= 10
"""

TOP_WORDS_PER_FILE_SQL = f"""
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY cnt DESC, word) AS INTEGER) AS rank,
       word, cnt
FROM {_FILE_COUNTS} QUALIFY rank <= 5
"""

BIGRAM_COUNT_SQL = f"""
SELECT ws[i] AS first, ws[i + 1] AS second, count(*) AS cnt
FROM ({DUCKDB_LINE_WORDS}), range(1, len(ws)) r(i)
GROUP BY 1, 2
"""

WORD_COOCCURRENCE_SQL = f"""
WITH d AS (SELECT line_id, list_sort(list_distinct(ws)) AS ws FROM ({DUCKDB_LINE_WORDS})),
     p AS (SELECT ws, unnest(range(1, len(ws))) AS i FROM d)
SELECT w1, w2, count(*) AS lines
FROM (SELECT ws[i] AS w1, unnest(ws[i + 1:]) AS w2 FROM p)
GROUP BY 1, 2
"""

WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS words, CAST(sum(cnt) AS BIGINT) AS occurrences
FROM {_COUNTS} GROUP BY 1
"""

CASE_VARIANTS_SQL = """
WITH forms AS (
  SELECT w AS form, count(*) AS cnt
  FROM (SELECT unnest(regexp_extract_all(
          CASE WHEN line_no = 1 THEN regexp_replace(value, '^' || chr(65279), '') ELSE value END,
          '[^ \\t\\n\\r\\f]+')) AS w
        FROM (SELECT DISTINCT ON (line_id) * FROM text_lines))
  GROUP BY 1)
SELECT {fold} AS word, count(*) AS forms, CAST(sum(cnt) AS BIGINT) AS occurrences,
       arg_min(form, (-cnt, form)) AS top_form
FROM forms GROUP BY 1 HAVING count(*) >= 2
""".replace("{fold}", duck_fold("form"))

VOCABULARY_FIRST_SEEN_SQL = f"""
WITH wd AS (SELECT DISTINCT word, CAST(timezone('UTC', landed_at) AS DATE) AS day FROM ({DUCKDB_WORD_ROWS})),
     firsts AS (SELECT word, min(day) AS day FROM wd GROUP BY 1)
SELECT day, count(*) AS words,
       CAST((SELECT count(*) FROM firsts f WHERE f.day = wd.day) AS BIGINT) AS new_words
FROM wd GROUP BY day
"""

LINE_PROFILE_SQL = """
SELECT path, count(*) AS lines,
       count(*) FILTER (WHERE value IS NULL) AS null_lines,
       count(*) FILTER (WHERE value IS NOT NULL
                        AND len(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) = 0) AS blank_lines,
       CAST(coalesce(sum(len(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+'))), 0) AS BIGINT) AS words,
       CAST(coalesce(max(length(value)), 0) AS BIGINT) AS max_chars,
       max(landed_at) AS last_landed
FROM (SELECT DISTINCT ON (line_id) * FROM text_lines)
GROUP BY 1
"""

DUPLICATE_LINES_SQL = """
SELECT value, count(*) AS lines, count(DISTINCT path) AS files
FROM (SELECT DISTINCT ON (line_id) * FROM text_lines)
WHERE value IS NOT NULL AND value <> ''
GROUP BY 1 HAVING count(*) >= 2
"""

ENCODE_LINES_UTF8_SQL = """
SELECT line_id, encode(value) AS bytes FROM (SELECT DISTINCT ON (line_id) * FROM text_lines)
"""
