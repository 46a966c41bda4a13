"""Property tests: the tokenizers agree with small Python models on generated text."""

from __future__ import annotations

import os
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyring.functions.text import comma_tokens, physical_lines
from tallyring.jobs import word_count as word_count_job
from tallyring.operators.words import count_words

# Characters that exercise every rule: delimiters, commas, line breaks, case,
# a vertical tab and a no-break space (which stay inside words), Greek sigma.
ALPHABET = "aAbZ,, \t\n\r\f\u000b Σσx"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40)


def model_tokens(value: str) -> list[str]:
    lines = re.split(r"\r\n|\r|\n", value)
    if value and value[-1] in "\r\n":
        lines = lines[:-1]
    out = []
    for line in lines:
        if line == "":
            out.append("")
            continue
        trimmed = line.rstrip(",")
        if trimmed:
            out.extend(trimmed.split(","))
    return out


def model_words(value: str) -> list[str]:
    return [w for w in re.split(r"[ \t\n\r\f]+", value.lower()) if w]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_comma_tokens_match_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    lines = df.select(F.explode(physical_lines("v")).alias("line"))
    got = Counter(r[0] for r in lines.select(F.explode(comma_tokens("line"))).collect())
    assert got == Counter(t for v in values for t in model_tokens(v))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_word_counts_match_model(spark, values):
    df = spark.createDataFrame([(i, 2, v) for i, v in enumerate(values)], "line_id long, line_no long, value string")
    got = {r.word: r.cnt for r in count_words(df).collect()}
    assert got == dict(Counter(w for v in values for w in model_words(v)))


def test_word_count_job_on_raw_text(spark, scratch_dir):
    # Made-up text files for the test.
    src = os.path.join(scratch_dir, "raw")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("Hello garden\nhello\tSPARK spark,\n\n")
    with open(os.path.join(src, "b.txt"), "w") as f:
        f.write("École école 你好\r\nhello")
    out = os.path.join(scratch_dir, "out")
    word_count_job.run(spark, src, out, fmt="text")
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == ["garden\t1", "hello\t3", "spark\t1", "spark,\t1", "école\t2", "你好\t1"]


def test_word_count_job_single_file(spark, sf0001, scratch_dir):
    from tallyring.plans import words

    out = os.path.join(scratch_dir, "one")
    word_count_job.run(spark, os.path.join(sf0001, "text_lines.parquet"), out, single_file=True)
    parts = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as f:
        lines = f.read().split("\n")[:-1]
    assert lines == [f"{r.word}\t{r.cnt}" for r in words.word_count(spark, sf0001).collect()]
