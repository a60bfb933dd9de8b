"""Jobs over the raw JSON-lines exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstyle.operators import cohort as C
from playstyle.operators import features as FT
from playstyle.plans import inputs as I
from playstyle.session import run_dir
from playstyle.sources import exports as X


def ingest_export_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parsed documents of the accepted export lines.

    The lines are parsed once, into ``out_dir/parsed``.  From there the accepted
    documents go to ``out_dir/documents`` in the stored-document layout and the
    rejected lines to ``out_dir/quarantine``.  ``out_dir`` defaults to a fresh folder
    in the shared one.  ``strict`` fails the run on any rejected line.
    """
    return X.accepted_documents(_parsed(spark, data_dir, out_dir or run_dir(spark, "exports"), strict))


def _parsed(spark: SparkSession, data_dir: str, out_dir: str, strict: bool = False) -> DataFrame:
    """The parsed export lines, stored together with the documents and the quarantine made from them."""
    X.parse_export_lines(I.export_lines(spark, data_dir)).write.mode("overwrite").parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    docs = X.strict_documents(parsed) if strict else X.accepted_documents(parsed)
    X.as_player_documents(docs).write.mode("overwrite").parquet(f"{out_dir}/documents")
    X.rejected_lines(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return parsed


def stored_documents(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The exports' accepted documents, written to ``out_dir`` with the rejected lines and read back."""
    _parsed(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/documents")


def export_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line that cannot become a document, with its reason."""
    return X.rejected_lines(X.parse_export_lines(I.export_lines(spark, data_dir)))


def cohort_from_exports_features(
    spark: SparkSession, data_dir: str, update_at=C.SNAPSHOT, max_rank=C.MAX_RANK, out_dir: str | None = None
) -> DataFrame:
    """kda3 features straight from the raw exports, with the game count.

    Rejected lines go to ``out_dir/quarantine`` and invalid games to
    ``out_dir/invalid_games``; ``out_dir`` defaults to a fresh folder in the shared one.
    """
    out_dir = out_dir or run_dir(spark, "exports")
    docs = stored_documents(spark, data_dir, out_dir)
    C.invalid_game_report(C.cohort_games(docs, update_at, max_rank)).write.mode("overwrite").parquet(f"{out_dir}/invalid_games")
    totals = FT.cohort_totals(docs, update_at, max_rank)
    return FT.player_kda_features(totals, with_count=True)
