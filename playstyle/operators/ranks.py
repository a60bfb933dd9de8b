"""Where a value stands among all values of its group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playstyle.session import stored


def share_below(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """(*group, value, below) for each distinct value: the share of its group's other rows that hold a lower one.

    Equal values are counted together, then dealt into ranges of values, so that a group of
    any size is ranked by many tasks; only a count for each range is added up in one place.
    NULL values take no part, and the only row of a group has a NULL share.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("n"))
    # Stored, since the range that a row falls into must not change between its uses.
    placed = stored(counts.repartitionByRange(*group, value).withColumn("range", F.spark_partition_id()), "value_ranges")
    whole = Window.partitionBy(*group)
    of_range = placed.groupBy(*group, "range").agg(F.sum("n").alias("held"))
    before = F.sum("held").over(whole.orderBy("range")) - F.col("held")
    starts = of_range.select(*group, "range", before.alias("before"), F.sum("held").over(whole).alias("total"))
    lower = F.col("before") + F.sum("n").over(Window.partitionBy(*group, "range").orderBy(value)) - F.col("n")
    return placed.join(starts, [*group, "range"]).select(*group, value, (lower / F.nullif(F.col("total") - 1, F.lit(0))).alias("below"))
