"""Run detection against a plain comparison of every pair of places."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tallyring.llm.periodic_runs import collapse_runs, find_runs, run_digests
from tallyring.llm.words import byte_codes, not_space, split_words, text_slices


def plain_runs(words: list[str], least: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at - start + period
                if at > start and length >= max(least, repeats * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in dropped)


def _texts() -> list[str | None]:
    draw = random.Random(3)
    texts = [None, "", " \t\n", "one", "word " * 500, "a b " * 40 + "a", "x" * 5_000]
    for _ in range(300):
        words: list[str] = []
        while len(words) < draw.randint(1, 250):
            part = draw.choices("abc", k=draw.randint(1, 12))
            words += part * draw.choice([1, 1, 2, 3, 5, 9])
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    return texts


def test_runs_match_the_plain_comparison():
    texts = _texts()
    for least, repeats in ((24, 3), (4, 2)):
        for row, data, bounds in text_slices(pa.array(texts), 2_000):
            runs = find_runs(split_words(data, bounds, byte_codes(False), not_space()), least, repeats)
            for at in range(len(bounds) - 1):
                own = runs.text == at
                found = list(zip(*(part[own].tolist() for part in runs[1:])))
                assert found == plain_runs((texts[row + at] or "").split(), least, repeats)


def test_collapsed_texts_and_digests(spark):
    texts = _texts()
    docs = spark.createDataFrame([(at, text, "kept") for at, text in enumerate(texts)], "doc_id long, text string, runs string")
    rows = collapse_runs(docs.repartition(3)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row["doc_id"]] or "").split()
        runs = plain_runs(words)
        assert [tuple(run) for run in row["runs"]] == runs
        assert row["collapsed"] == plain_collapse(words, runs)
    best = {row["doc_id"]: row for row in run_digests(collapse_runs(docs)).collect()}
    for at, text in enumerate(texts):
        runs = plain_runs((text or "").split())
        most = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None, None, None))
        assert (best[at]["n_runs"], best[at]["start"], best[at]["length"], best[at]["period"]) == (len(runs), *most)


def test_empty_table_and_runs_in_long_prose(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    prose = [f"w{value}" for value in np.random.default_rng(1).integers(0, 5_000, 60_000)]
    prose[30_000:30_000] = ["menu", "home", "about", "contact"] * 9
    found = collapse_runs(spark.createDataFrame([(1, " ".join(prose))], "doc_id long, text string")).first()
    assert [tuple(run) for run in found["runs"]] == [(30_000, 36, 4)]
