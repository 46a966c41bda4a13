"""Phrase mining against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyring.llm.phrases import PhraseCounter, association, collocations


def plain_collocations(rows, longest=3, least=10, percent=50, top=2_000):
    counts = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        folded = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                found.update(tuple(words[at : at + size]) for at in range(len(words) - size + 1))
    result = set()
    for lang, f in counts.items():
        n = sum(number for phrase, number in f.items() if len(phrase) == 1)
        candidates = {phrase: number for phrase, number in f.items() if len(phrase) > 1 and number >= least}
        covered = set()
        for phrase, number in candidates.items():
            for size in range(2, len(phrase)):
                for at in range(len(phrase) - size + 1):
                    part = phrase[at : at + size]
                    if 100 * number >= percent * f[part]:
                        covered.add(part)
        scored = []
        for phrase, a in candidates.items():
            if phrase not in covered:
                cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return result


def _rows(seed: int, texts: int):
    draw = random.Random(seed)
    words = ["New", "york", "the", "of", "état", "日本", "big", "apple", "x y", "a-b", "Ü"]
    rows = [(None, None), ("en", ""), ("en", " \t. , !"), ("en", "one")]
    for at in range(texts):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\x0b"]) for _ in range(draw.randint(1, 80)))
        rows.append((draw.choice(["en", "fr", None]), text))
    return rows


def test_collocations_match_plain_counting(spark):
    rows = _rows(1, 250)
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("a", F.lit("extra")).repartition(4)
    for options in ({}, {"top": 7}, {"longest": 4}):
        found = collocations(docs, **options)
        assert {tuple(row) for row in found.collect()} == plain_collocations(rows, options.get("longest", 3), top=options.get("top", 2_000))
    assert collocations(docs.limit(0)).count() == 0


def test_collocations_of_the_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("lang", "text")
    found = {tuple(row) for row in collocations(docs).collect()}
    assert found and found == plain_collocations([tuple(row) for row in docs.collect()])


def test_spilled_runs_add_up_to_the_same_counts():
    texts = [(lang or "und", (text or "").encode()) for lang, text in _rows(2, 400)]

    def counted(**options):
        counter, total = PhraseCounter(3, **options), Counter()
        parts = [part for lang, text in texts for part in (*counter.read(lang, text), *counter.count())]
        for row in (row for part in (*parts, *counter.count(last=True)) for row in part.to_pylist()):
            for line in row["endings"].split("\n"):
                ending, _, number = line.partition("\t")
                total[f"{row['root']} {ending}".strip()] += int(number or 1)
        return total

    whole = counted()
    assert counted(capacity=100) == whole
    assert counted(vocabulary=5) == whole


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 999_999_999_999, 1_000_000_000_000, 999_999_999_999_989
    row = spark.range(1).select(association(F.lit(a), F.lit(left), F.lit(right)).alias("score")).first()
    assert row["score"] == 10**6 * a * a // (left * right)
