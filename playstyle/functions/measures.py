"""Column expressions for per-game and per-player measures.

All of them are built-in Catalyst expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Holds the rate of the largest 32-bit creep score over one second.
RATE_TYPE = "decimal(14,2)"


def crawl_seconds(update_at: Column) -> Column:
    """A crawl's time in seconds; some crawls were stored in milliseconds."""
    return F.when(update_at > 10**11, F.call_function("div", update_at, F.lit(1000))).otherwise(update_at)


def cs_per_minute(cs: Column, length: Column) -> Column:
    """Creep score per minute, ``cs * 60 / length``, rounded half up to 2 places.

    ``length`` is in seconds.  The value is computed exactly in integers:
    hundredths = floor((|cs| * 6000 * 2 + length) / (2 * length)), with the sign
    of ``cs`` (half up means away from zero, as ``BigDecimal.HALF_UP``).  Using
    integer arithmetic avoids both 32-bit overflow of ``cs * 60`` and the double
    rounding a decimal division followed by ``round`` could suffer.  NULL when
    ``cs`` or ``length`` is NULL or ``length`` is not positive.
    """
    mag = F.abs(cs.cast("bigint")) * F.lit(12000) + length.cast("bigint")
    den = length.cast("bigint") * F.lit(2)
    hundredths = F.floor(mag.cast("decimal(20,0)") / den.cast("decimal(11,0)"))
    signed = F.when(cs < 0, -hundredths).otherwise(hundredths)
    rate = (signed.cast("decimal(18,0)") / F.lit(100).cast("decimal(3,0)")).cast(RATE_TYPE)
    return F.when(cs.isNotNull() & (length > 0), rate)


def kda_ratio(kills: Column, assists: Column, deaths: Column) -> Column:
    """(kills + assists) / deaths as a double; NULL when deaths is 0 (also 0/0)."""
    return F.try_divide((kills + assists).cast("double"), deaths.cast("double"))


def mean_of(total: Column, count: Column) -> Column:
    """A sum divided by a count, as a double."""
    return total.cast("double") / count.cast("double")


# Every value is taken at 18 decimal places and added exactly, so a total does
# not depend on the order in which partitions and rows are combined.
EXACT_SUM_TYPE = "decimal(38,18)"


def exact_sum(x: Column) -> Column:
    """Sum of doubles that is the same for every row order and partitioning.

    Values and totals must stay below 1e20 in magnitude; the metrics summed this
    way (squared distances, coordinates, silhouettes of feature points) do.
    """
    return F.sum(x.cast(EXACT_SUM_TYPE)).cast("double")


def exact_mean(x: Column) -> Column:
    """Mean of the non-NULL values of ``x`` from :func:`exact_sum`."""
    return exact_sum(x) / F.count(x).cast("double")


def double_text(x: Column) -> Column:
    """Render a double in the shortest form that reads back as the same value.

    Spark's double-to-string cast gives at least one digit after the point and
    scientific form below 1e-3 and from 1e7 on (``2.0``, ``5.0E-4``, ``1.0E7``).
    """
    return x.cast("double").cast("string")


def vector_text(arr: Column) -> Column:
    """Render an array of doubles as ``[v0,v1,...]`` with :func:`double_text`."""
    return F.concat(F.lit("["), F.array_join(F.transform(arr, double_text), ","), F.lit("]"))
