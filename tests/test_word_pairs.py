"""Words that share lines: counted as in plain Python, and formed after the shuffle."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from tallyring.operators.words import COMMON_WORDS, cooccurring_pairs


def test_pairs_of_common_and_rare_words(spark):
    # Lines made up for the test: every word number divides the line's, so low numbers are common.
    texts = [" ".join(f"W{n}" for n in range(1, 2 * COMMON_WORDS) if line % n == 0 or n == line) for line in range(1, 2 * COMMON_WORDS)]
    texts += ["one", "", None, "b a b", " ".join(f"w{n}" for n in range(COMMON_WORDS - 50, COMMON_WORDS + 50))]
    lines = spark.createDataFrame([(i, text) for i, text in enumerate(texts, 2)], "line_no int, value string")
    expected = Counter(pair for text in texts for pair in combinations(sorted(set((text or "").lower().split())), 2))
    pairs = cooccurring_pairs(lines)
    rows = pairs.collect()
    assert {(row.w1, row.w2): row.lines for row in rows} == expected and len(rows) == len(expected)

    plan = [line.strip(" :+-") for line in pairs._jdf.queryExecution().executedPlan().toString().splitlines()]
    counted = next(i for i, line in enumerate(plan) if line.startswith("HashAggregate(keys=[group"))
    assert plan[counted + 1].startswith("HashAggregate")  # no shuffle between forming and counting
    assert cooccurring_pairs(lines.limit(0)).count() == 0
