"""Comma-separated field jobs over the ``field_lines`` table.

A stored value may hold several physical lines (split at LF, CR or CRLF; a final
terminator adds no line). Per physical line an empty line gives one empty
token; otherwise trailing commas are dropped, a line left empty gives no token,
and the rest splits at every comma, keeping case, spaces and quote characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyring.functions.text import char_length, comma_tokens, physical_lines
from tallyring.operators.counts import count_by_key, sort_by_count
from tallyring.session import table
from tallyring.sources.lines import distinct_lines


def field_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One row per physical line of the de-duplicated ``field_lines`` values: ``line``."""
    values = distinct_lines(table(spark, tables, "field_lines"), ["value"])
    return values.select(F.explode(physical_lines("value")).alias("line"))


def tokens(lines: DataFrame, line: str = "line", sep: str = ",") -> DataFrame:
    """One row per token of each line: ``token``."""
    return lines.select(F.explode(comma_tokens(line, sep)).alias("token"))


def positioned_tokens(lines: DataFrame, line: str = "line", sep: str = ",") -> DataFrame:
    """One row per token with its 1-based field position: ``position, token``."""
    exploded = lines.select(F.posexplode(comma_tokens(line, sep)).alias("pos", "token"))
    return exploded.select((F.col("pos") + 1).cast("int").alias("position"), "token")


def count_tokens(lines: DataFrame, line: str = "line", sep: str = ",") -> DataFrame:
    """``token, cnt`` most frequent first, ties by token (UTF-8 byte order)."""
    return sort_by_count(count_by_key(tokens(lines, line, sep), "token"), "token")


def token_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """``token, cnt`` over all delimited lines, most frequent first."""
    return count_tokens(field_lines(spark, tables))


def token_frequency_by_position(spark: SparkSession, tables: str) -> DataFrame:
    """``position, token, cnt``: token counts per field position."""
    return count_by_key(positioned_tokens(field_lines(spark, tables)), ["position", "token"])


def field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """``position, lines, empty, distinct_tokens, max_chars`` per field position.

    Tokens are first combined per (position, token), so the wide first positions
    shuffle one row per distinct token rather than one per line.
    """
    per_token = positioned_tokens(field_lines(spark, tables)).groupBy("position", "token").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_token.groupBy("position").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("token") == "", F.col("n"))), F.lit(0)).cast("bigint").alias("empty"),
        F.count(F.lit(1)).alias("distinct_tokens"),
        F.max(char_length("token")).cast("bigint").alias("max_chars"),
    )


# DuckDB test SQL: physical lines of each de-duplicated value, then their tokens.
_DUCK_LINES = """
SELECT unnest(CASE WHEN regexp_matches(value, '[\\r\\n]$') THEN parts[1:len(parts) - 1] ELSE parts END) AS line
FROM (SELECT value, regexp_split_to_array(value, '\\r\\n|\\r|\\n') AS parts
      FROM (SELECT DISTINCT ON (line_id) * FROM field_lines) WHERE value IS NOT NULL)
"""

_DUCK_TOKENS = f"""
SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []
            ELSE string_split(rtrim(line, ','), ',') END AS toks
FROM ({_DUCK_LINES})
"""

TOKEN_FREQUENCY_SQL = f"""
SELECT token, count(*) AS cnt FROM (SELECT unnest(toks) AS token FROM ({_DUCK_TOKENS}))
GROUP BY 1 ORDER BY cnt DESC, token
"""

TOKEN_FREQUENCY_BY_POSITION_SQL = f"""
SELECT CAST(i AS INTEGER) AS position, toks[i] AS token, count(*) AS cnt
FROM ({_DUCK_TOKENS}), range(1, len(toks) + 1) r(i)
GROUP BY 1, 2
"""

FIELD_PROFILE_SQL = f"""
SELECT CAST(i AS INTEGER) AS position, count(*) AS lines, count(*) FILTER (WHERE toks[i] = '') AS empty,
       count(DISTINCT toks[i]) AS distinct_tokens, CAST(max(length(toks[i])) AS BIGINT) AS max_chars
FROM ({_DUCK_TOKENS}), range(1, len(toks) + 1) r(i)
GROUP BY 1
"""
