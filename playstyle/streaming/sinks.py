"""Idempotent micro-batch sinks and the reader of the tables they keep.

A streaming query may re-run a micro-batch after a failure (an executor lost,
the driver restarted from its checkpoint).  For the file source the re-run
batch holds exactly the same rows, because the source offsets of every batch
are logged in the checkpoint before the batch runs.  The sinks below therefore
write each batch to its own folder ``batch_id=N`` with mode ``overwrite``: a
re-run replaces the earlier attempt instead of adding to it, which makes the
tables exactly-once without a transactional table format.

Two kinds of table are kept this way:

* append tables (documents, quarantines): the table is every batch folder;
* updatable tables (running aggregates written in ``update`` mode): a batch
  holds the new values of the keys it changed, and the current table is, per
  key, the row of the highest batch.  :func:`current_rows` reads it with one
  aggregation (``max_by``), partially aggregated before its shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.errors import AnalysisException

BATCH_COLUMN = "batch_id"


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return False
    return True


def refuse_other_batches(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Fail when the table at ``path`` holds batches but its stream would start anew.

    A new stream counts its batches from 0 and would replace some of the earlier
    stream's batches and leave others.
    """
    if _exists(spark, path) and not _exists(spark, f"{checkpoint}/metadata"):
        raise ValueError(f"{path} holds the batches of another stream; use its checkpoint or a new output folder")


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing (optionally transformed) batches to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, path, batch_id)

    return write


def split_writer(outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]):
    """A ``foreachBatch`` function writing several views of each batch, each to its own table.

    ``outputs`` maps a name to (path, transform).  The batch is persisted while
    the views are written, so the source rows are read and parsed once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, transform in outputs.values():
                write_batch(transform(batch), path, batch_id)
        finally:
            batch.unpersist()

    return write


def _with_batch(schema: StructType) -> StructType:
    if BATCH_COLUMN in schema.fieldNames():
        return schema
    return StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])


def table_with_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a batch-folder table with their ``batch_id`` (empty before the first batch)."""
    full = _with_batch(schema)
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], full)


def append_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of an append table kept by :func:`batch_writer`."""
    return table_with_batches(spark, path, schema).drop(BATCH_COLUMN)


def current_rows(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The current content of an updatable table: per key, the row of the latest batch."""
    values = [f.name for f in schema.fields if f.name not in keys and f.name != BATCH_COLUMN]
    history = table_with_batches(spark, path, schema)
    latest = history.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[v].alias(v) for v in values])


def latest_groups(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The current content of a table whose batches replace all rows of the ``keys`` they hold."""
    history = table_with_batches(spark, path, schema)
    latest = history.groupBy(*keys).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return history.join(latest, [*keys, BATCH_COLUMN], "left_semi").select(*schema.fieldNames())
