"""Readers for the crawl tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstyle import schema as S


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_player_documents(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    game_fields=S.GAME_FIELDS,
    options: dict | None = None,
) -> DataFrame:
    """Read stored player documents with the document schema.

    ``fmt`` is any Spark source that can deliver the nested layout: ``parquet``
    (the default), ``json`` (read in FAILFAST mode, so a value that does not fit
    the schema stops the job instead of silently becoming NULL) or a document-
    store connector such as ``mongodb`` where it is installed, with its
    ``options``.  ``game_fields`` narrows the nested game struct that is read.
    """
    opts = dict(options or {})
    if fmt == "json":
        opts.setdefault("mode", "FAILFAST")
    reader = spark.read.schema(S.document_schema(game_fields)).format(fmt).options(**opts)
    return reader.load(path)


def read_probe_players(spark: SparkSession, path: str) -> DataFrame:
    """Hand-written probe points of the kda3 space."""
    return spark.read.schema(S.PROBE).parquet(path)


def read_saved_centres(spark: SparkSession, path: str) -> DataFrame:
    """Centres of k-means models stored as rows (one row per model and cluster)."""
    return spark.read.schema(S.CENTRES).parquet(path)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON-lines exports, one row per line."""
    return spark.read.schema(S.EXPORT_LINES).parquet(path)
