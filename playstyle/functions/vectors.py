"""Vector arithmetic on array<double> columns against a few literal vectors.

Centres of a k-means model and principal components are model-sized (k or
``dims`` vectors of a handful of coordinates), so they are inlined into the
expressions as literals: every executor evaluates nearest-centre and projection
arithmetic inside generated code, with no join and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def element(arr: Column, i: int) -> Column:
    """Element ``i`` (0-based) of an array column."""
    return arr.getItem(i)


def dot(arr: Column, vec: Sequence[float]) -> Column:
    """Dot product of an array column with a literal vector."""
    terms = [element(arr, i) * F.lit(float(v)) for i, v in enumerate(vec)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def squared_norm(arr: Column, dims: int) -> Column:
    """Sum of squares of the first ``dims`` elements."""
    out = element(arr, 0) * element(arr, 0)
    for i in range(1, dims):
        out = out + element(arr, i) * element(arr, i)
    return out


def squared_distance(arr: Column, vec: Sequence[float]) -> Column:
    """Squared Euclidean distance from an array column to a literal vector."""
    return _squared_distance(arr, [F.lit(float(v)) for v in vec])


def _squared_distance(arr: Column, coordinates: Sequence[Column]) -> Column:
    out = None
    for i, v in enumerate(coordinates):
        diff = element(arr, i) - v
        term = diff * diff
        out = term if out is None else out + term
    return out


def nearest(arr: Column, centres: dict[int, Sequence[float]]) -> Column:
    """Struct ``(d2, cluster)`` of the nearest centre; ties go to the lowest cluster.

    The centres are one literal array, so the expression does not grow with their
    number.  Structs order by their fields in turn, so ``array_min`` picks the
    smallest squared distance and, among equal distances, the smallest cluster id.
    """
    if not centres:
        raise ValueError("a model needs at least one centre")
    dims = len(next(iter(centres.values())))
    model = F.array(*[F.struct(F.lit(int(c)).alias("cluster"), F.array(*[F.lit(float(x)) for x in v]).alias("centre")) for c, v in sorted(centres.items())])

    def candidate(c: Column) -> Column:
        return F.struct(_squared_distance(arr, [c["centre"][i] for i in range(dims)]).alias("d2"), c["cluster"].alias("cluster"))

    return F.array_min(F.transform(model, candidate))
