"""Text lines of results and metrics, rendered by Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstyle.functions.measures import double_text, vector_text


def assignment_line(sid: Column, features: Column, prediction: Column) -> Column:
    """``(sid,[v0,v1,v2]) -> cluster`` with each double in its shortest round-trip form."""
    return F.concat(F.lit("("), sid, F.lit(","), vector_text(features), F.lit(") -> "), prediction.cast("string"))


def format_assignment_lines(assignments: DataFrame) -> DataFrame:
    """One text line per scored point."""
    return assignments.select(assignment_line(F.col("sid"), F.col("features"), F.col("prediction")).alias("line"))


def _metric_text(x: Column) -> Column:
    return F.coalesce(double_text(x), F.lit("NaN"))


def format_metric_lines(metrics: DataFrame) -> DataFrame:
    """One line per fit under its space: the silhouette and cost, or the silhouette alone when k is NULL."""
    with_k = F.concat(
        F.lit("k = "),
        F.col("k").cast("string"),
        F.lit("'s Silhouette with squared euclidean distance = "),
        _metric_text(F.col("silhouette")),
        F.lit(", cost = "),
        _metric_text(F.col("cost")),
    )
    single = F.concat(F.lit("Silhouette with squared euclidean distance = "), _metric_text(F.col("silhouette")))
    return metrics.select("space", F.when(F.col("k").isNull(), single).otherwise(with_k).alias("line"))
