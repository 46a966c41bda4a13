"""Every operator and pipeline stage on rows that the test makes up to be awkward."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyring.llm import bpe, language, near_duplicates, packing, periodic_runs, perplexity
from tallyring.llm import quality_model, quality_rules, secret_scan, spot_signatures

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "The river bends east of the old mill and then runs slowly through a wide green valley of farms"
ROWS = [
    (1, PROSE, "en", "a", 90),
    (1, PROSE, "en", "a", 90),
    (2, None, None, None, None),
    (3, "", "en", "a", 0),
    (None, " \n\t ", "en", None, 4),
    (4, "word " * 30_000, "en", "a", 150_000),
    (5, "x" * 200_000, None, "b", 200_000),
    (6, "日本語 \U0001f600 é", "ja", "b", 8),
]


def _quality_scores(docs):
    network = quality_model.train(["good prose here", "### $$$ &&&"], quality_model.np.array([1, 0], "float32"))
    return quality_model.score(docs, network)


OPERATORS = {
    "near duplicates": near_duplicates.near_duplicates,
    "quality scores": _quality_scores,
    "quality without labels": lambda docs: quality_model.score(docs, None),
    "languages": lambda docs: language.identify(docs, language.dictionaries(docs)),
    "fingerprints": lambda docs: spot_signatures.fingerprints(docs, {"text": "fingerprint"}),
    "packing": packing.pack,
    "periodic runs": periodic_runs.collapse_runs,
    "secrets": secret_scan.scan,
    "quality rules": quality_rules.rule_verdicts,
    "perplexity": lambda docs: perplexity.perplexity(docs, F.lit(True)),
    "token ids": lambda docs: bpe.encode(docs, decode=True),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_awkward_rows_and_clashing_columns(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    for clash in ("score", "ids", "count", "key", "spans", "kept", "row", "length"):
        docs = docs.withColumn(clash, F.lit("mine"))
    found = OPERATORS[name](docs).collect()
    if name == "packing":  # long texts have several pieces
        found = [row for row in found if row["piece"] == 0]
    assert len(found) == len(ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(1, 1, 0), (4, 0, 0), (4, 0, 0), (None, 1, 0), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_pipeline_stages(spark, tables, name, stage):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumn("score", F.lit("mine")).withColumn("spans", F.lit(1))
    found = stage(spark, docs, tables)
    assert stage(spark, docs.limit(0), tables).count() == 0
    if name != "packing":
        assert found.columns == docs.columns
    assert found.count() > 0


def test_pipeline_keeps_one_copy_of_clean_prose(spark, tables):
    pieces = corpus_pipeline.run(spark, tables)
    assert [row["doc_id"] for row in pieces.collect()].count(1) == 1
