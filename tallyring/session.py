"""Session-level helpers: where to read tables and where jobs may write.

Jobs that write tables, checkpoints or streaming state put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. A job never invents a
machine-local folder: on a cluster every executor must see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


CATALOG_PREFIX = "catalog:"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table.

    ``tables_dir`` is either a folder holding ``<name>.parquet`` or
    ``catalog:<database>``, which reads the catalog table ``<database>.<name>``.
    Catalog tables keep their bucketing: a line table bucketed by ``line_id``
    is de-duplicated without a shuffle.
    """
    if tables_dir.startswith(CATALOG_PREFIX):
        return spark.table(f"{tables_dir[len(CATALOG_PREFIX):]}.{name}")
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{work_dir(spark)}/tallyring/{job}-{uuid.uuid4().hex}"
