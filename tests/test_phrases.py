"""Phrase search and repeated phrases, of any length, compared with plain Python."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from tallyring.operators.repeated_phrases import repeated_phrases
from tallyring.operators.words import word_arrays
from tallyring.plans import phrases as phrase_jobs
from tallyring.plans.words import text_lines
from tallyring.session import work_dir

# Lines made up for the test.
LINES = [
    (1, "f", 1, "﻿A b a b a b"),
    (2, "f", 2, "x a b c d e f g x a b c d e f g"),
    (3, "f", 3, "a b c d e f"),
    (4, "f", 4, "ab c"),
    (5, "f", 5, ""),
    (6, "f", 6, None),
    (7, "f", 7, "a"),
]


def test_more_lines_are_indexed_by_more_tasks(spark, sf0001, scratch_dir, monkeypatch):
    monkeypatch.setattr(phrase_jobs, "TASK_LINES", 50)
    phrase_jobs.phrase_search(spark, sf0001, scratch_dir)
    tasks = phrase_jobs.table(spark, sf0001, "text_lines").count() // 50 + 1
    assert len(list(Path(scratch_dir).rglob("part-*.parquet"))) == tasks > 8


def longest_repeats(texts, least_lines):
    """Count the phrases of each length in turn, and drop those inside a longer one."""
    found, shorter, length = {}, {}, 2
    while True:
        lines = {}
        for line_id, words in texts:
            for at in range(len(words) - length + 1):
                lines.setdefault(tuple(words[at : at + length]), set()).add(line_id)
        repeated = {phrase: len(ids) for phrase, ids in lines.items() if len(ids) >= least_lines}
        inside = {part for phrase in repeated for part in (phrase[:-1], phrase[1:])}
        found |= {phrase: n for phrase, n in shorter.items() if phrase not in inside}
        if not repeated:
            return {(" ".join(phrase), len(phrase), n) for phrase, n in found.items()}
        shorter, length = repeated, length + 1


@pytest.mark.parametrize("least_lines", [1, 2, 3])
def test_longest_repeats_of_small_texts(spark, least_lines):
    lines = spark.createDataFrame(LINES, "line_id long, path string, line_no int, value string")
    texts = [(line_id, (value or "").lstrip("\ufeff").lower().split()) for line_id, _, _, value in LINES]
    assert {tuple(row) for row in repeated_phrases(lines, least_lines).collect()} == longest_repeats(texts, least_lines)


def test_longest_repeats_of_all_lines(spark, sf0001):
    texts = word_arrays(text_lines(spark, sf0001, ["line_no", "value"]), keep=["line_id"]).where("words is not null").collect()
    found = [tuple(row) for row in phrase_jobs.repeated_phrases(spark, sf0001).collect()]
    assert len(found) == len(set(found)) and set(found) == longest_repeats(texts, 5)


def test_nothing_repeats(spark):
    lines = spark.createDataFrame(LINES, "line_id long, path string, line_no int, value string")
    assert repeated_phrases(lines.limit(0)).count() == repeated_phrases(lines, 9).count() == 0


def test_copies_of_lines_count_once(spark):
    lines = spark.createDataFrame(LINES, "line_id long, path string, line_no int, value string")
    once, twice = (sorted(map(tuple, repeated_phrases(rows, 2).collect())) for rows in (lines, lines.union(lines)))
    assert once == twice


def test_places_of_common_words_are_not_stored(spark):
    # Made up for the test: every word and every pair of words recurs, but no four words do.
    drawn = random.Random(1)
    texts = [(line_id, [f"w{drawn.randrange(40)}" for _ in range(10)]) for line_id in range(4000)]
    lines = spark.createDataFrame([(line_id, 2, " ".join(words)) for line_id, words in texts], "line_id long, line_no int, value string")

    def stored():
        return sum(path.stat().st_size for path in Path(work_dir(spark)).rglob("*") if path.is_file())

    before = stored()
    found = {tuple(row) for row in repeated_phrases(lines).collect()}
    assert found == longest_repeats(texts, 5)
    assert stored() - before < sum(len(word) + 1 for _, words in texts for word in words)
