"""Running Structured Streaming jobs to completion and reading their results.

Two sink shapes cover every stream in the package:

* Append streams (each output row is final) use Spark's Parquet file sink, which
  commits every micro-batch exactly once through its checkpointed metadata log.
* Update streams (running aggregates) append each micro-batch's changed rows with its
  number. Of the rows of a key, the one of the highest batch counts, so a micro-batch
  replayed after a restart counts once.

Sources read a table folder as a stream with ``pathGlobFilter`` selecting the
table's files, so new files landing in the folder become new micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyring.sources.stored import latest_rows, read_if_stored


def table_stream(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``pattern``.

    Without ``schema`` it is taken from the files present now.
    """
    folder = folder.rstrip("/")
    if schema is None:
        schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def named_table_stream(spark: SparkSession, tables: str, name: str, **kw) -> DataFrame:
    """Stream one table of a tables folder: ``<tables>/<name>.parquet``, a single file or a
    folder of part files. New part files become new micro-batches."""
    folder, file = tables.rstrip("/"), f"{name}.parquet"
    files = spark.read.parquet(f"{folder}/{file}").inputFiles()
    if [path.rsplit("/", 1)[1] for path in files] == [file]:  # streams read folders only
        return table_stream(spark, folder, file, **kw)
    return table_stream(spark, f"{folder}/{file}", "*.parquet", **kw)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def run_append(
    df: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Append every output row to the Parquet table at ``out_dir`` (exactly once)."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _finish(writer.start(out_dir), wait)


def run_batches(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Hand all that has arrived to ``write(batch, batch_id)``, one micro-batch at a time.

    A micro-batch that a stop interrupts comes again with the same number.
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    _finish(writer.trigger(availableNow=True).start(), wait=True)


def run_updates(df: DataFrame, keys: Sequence[str], out_dir: str, checkpoint: str) -> DataFrame:
    """Run a running aggregate over all that has arrived; return its current row per key.

    Each micro-batch appends the rows that it changes to the table at ``out_dir``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out_dir)

    run_batches(df, write, checkpoint, mode="update")
    stored = read_if_stored(df.sparkSession, out_dir)
    if stored is None:
        return df.sparkSession.createDataFrame([], df.schema)
    return latest_rows(stored, keys, "batch_id").select(df.columns)


def read_output(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The rows a stream wrote to ``out_dir``; a stream whose source had no rows
    writes nothing, which reads as an empty table of ``schema``. Other errors are raised."""
    return read_if_stored(spark, out_dir, schema)
