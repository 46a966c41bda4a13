"""Text tokenizing Column expressions.

Two tokenizers with deliberately different rules:

* words: maximal runs of characters other than space, tab, LF, CR and form feed,
  case-folded with Spark's ``lower`` (Unicode full default lower-casing).
  Vertical tab, no-break space and U+3000 stay inside words.
* comma tokens: every comma-separated field of a physical line, case and spaces
  kept, trailing empty fields dropped, an empty line giving one empty token.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that end a word: space, tab, LF, CR, form feed.
WORD_DELIMITERS = "[ \\t\\n\\r\\f]+"
# A line ends at CRLF, LF or CR.
LINE_BREAK = "\\r\\n|\\r|\\n"
BOM = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c: Column | str) -> Column:
    """Unicode full default lower-casing (final sigma and dotted capital I included)."""
    return F.lower(_col(c))


def strip_leading_bom(c: Column | str) -> Column:
    """Drop one U+FEFF at the very start of the text."""
    return F.regexp_replace(_col(c), "\\A" + BOM, "")


def split_words(c: Column | str) -> Column:
    """Array of the non-empty runs between word delimiters, as written. NULL gives NULL."""
    return F.array_remove(F.split(_col(c), WORD_DELIMITERS, -1), "")


def words(c: Column | str) -> Column:
    """Array of case-folded words of a text (lower-casing a whole line equals
    lower-casing each word, since the delimiters are neither cased nor case-ignorable)."""
    return split_words(fold_case(c))


def line_words(value: Column | str, line_no: Column | str) -> Column:
    """Words of one stored line; a BOM opening line 1 of a file is not part of a word."""
    v = _col(value)
    v = F.when(_col(line_no) == 1, strip_leading_bom(v)).otherwise(v)
    return words(v)


def physical_lines(c: Column | str) -> Column:
    """Split a value at LF, CR or CRLF; a terminator at the very end adds no line.

    ``''`` gives ``['']``; ``'a\\n'`` gives ``['a']``; NULL gives NULL.
    """
    v = _col(c)
    parts = F.split(v, LINE_BREAK, -1)
    ends_with_break = v.rlike("[\\r\\n]\\z")
    return F.when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def comma_tokens(line: Column | str, sep: str = ",") -> Column:
    """Fields of one physical line split at a one-character separator.

    An empty line gives one empty token; otherwise trailing separators are
    removed, a line left empty gives no token, and the rest splits at every
    separator. Quotes do not protect separators.
    """
    ln = _col(line)
    q = "\\Q" + sep + "\\E"
    trimmed = F.regexp_replace(ln, "(" + q + ")+\\z", "")
    return (
        F.when(ln == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, q, -1))
    )


def char_length(c: Column | str) -> Column:
    """Number of Unicode code points."""
    return F.char_length(_col(c))
