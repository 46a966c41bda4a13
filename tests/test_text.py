"""Tokenizer rules: whitespace words and comma-separated tokens."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyring.functions.text import comma_tokens, line_words, physical_lines, words
from tallyring.operators.words import count_words
from tallyring.plans.fields import count_tokens


def test_word_count_fixture(spark):
    lines = ["Hello garden", "  hello\tSPARK  spark,", "", '"quoted" École école', "你好 hello"]
    df = spark.createDataFrame([(i, 2, v) for i, v in enumerate(lines)], "line_id long, line_no long, value string")
    got = [tuple(r) for r in count_words(df).collect()]
    assert got == [('"quoted"', 1), ("garden", 1), ("hello", 3), ("spark", 1), ("spark,", 1), ("école", 2), ("你好", 1)]


def test_only_five_delimiters(spark):
    df = spark.createDataFrame([("a\u000bb a\u00a0b a\u3000b c\fd\re\nf",)], "v string")
    assert df.select(words("v")).first()[0] == ["a\u000bb", "a\u00a0b", "a\u3000b", "c", "d", "e", "f"]


def test_full_lower_casing(spark):
    df = spark.createDataFrame([("İx ΟΔΟΣ Σ ß",)], "v string")
    assert df.select(words("v")).first()[0] == ["i\u0307x", "\u03bf\u03b4\u03bf\u03c2", "σ", "ß"]


def test_bom_dropped_only_on_first_line(spark):
    df = spark.createDataFrame([(1, 1, "\ufeffHello"), (2, 2, "\ufeffHello")], "line_id long, line_no long, value string")
    got = dict(tuple(r) for r in count_words(df).collect())
    assert got == {"hello": 1, "\ufeffhello": 1}


def test_null_gives_no_words(spark):
    df = spark.createDataFrame([(1, 1, None)], "line_id long, line_no long, value string")
    assert count_words(df).count() == 0


def test_word_order_is_utf8_byte_order(spark):
    vals = ["😀", "～", "中", "é", "z", "a", "Z"]
    df = spark.createDataFrame([(i, 2, v) for i, v in enumerate(vals)], "line_id long, line_no long, value string")
    got = [r.word for r in count_words(df).collect()]
    assert got == sorted(got, key=lambda w: w.encode("utf-8"))


def test_comma_tokens_fixture(spark):
    cases = {
        "a,b,a": ["a", "b", "a"],
        "A, a": ["A", " a"],
        "a,,b,,": ["a", "", "b"],
        ",c": ["", "c"],
        ",,": [],
        "": [""],
        '"x,y"': ['"x', 'y"'],
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r[0]: r[1] for r in df.select("v", comma_tokens("v")).collect()}
    assert got == cases


def test_token_frequency_fixture(spark):
    lines = ["a,b,a", "A, a", "a,,b,,", ",c", ",,", ""]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    got = [tuple(r) for r in count_tokens(df).collect()]
    assert got == [("", 3), ("a", 3), ("b", 2), (" a", 1), ("A", 1), ("c", 1)]


def test_physical_lines(spark):
    cases = {"x\ny\n": ["x", "y"], "p\r\nq\rr": ["p", "q", "r"], "": [""], "\n": [""], "a\n\nb": ["a", "", "b"]}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r[0]: r[1] for r in df.select("v", physical_lines("v")).collect()}
    assert got == cases


def test_counts_do_not_depend_on_partitioning(spark, sf0001):
    from tallyring.plans.words import text_lines

    lines = text_lines(spark, sf0001, ["line_no", "value"])
    a = {tuple(r) for r in count_words(lines.repartition(1)).collect()}
    b = {tuple(r) for r in count_words(lines.repartition(7, "line_id")).collect()}
    assert a == b
    total = lines.select(F.sum(F.size(line_words("value", "line_no")))).first()[0]
    assert sum(c for _, c in a) == total


def test_to_pairs(spark):
    from tallyring.operators.counts import to_pairs

    df = spark.createDataFrame([("a", 3)], "word string, cnt long")
    assert [tuple(r) for r in to_pairs(df, "word").collect()] == [("a", 1)]
    assert [tuple(r) for r in to_pairs(df, "word", "cnt", swap=True).collect()] == [(3, "a")]


def test_merging_partial_counts_equals_counting_the_whole(spark, sf0001):
    from tallyring.operators.counts import merge_counts
    from tallyring.plans.words import text_lines

    lines = text_lines(spark, sf0001, ["line_no", "value"])
    odd = lines.filter(F.col("line_id") % 2 == 1)
    even = lines.filter(F.col("line_id") % 2 == 0)
    merged = merge_counts([count_words(odd), count_words(even)], "word", "cnt")
    assert {tuple(r) for r in merged.collect()} == {tuple(r) for r in count_words(lines).collect()}
