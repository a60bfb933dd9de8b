"""Jobs that compare players by how they play: who is alike, who stands apart, who changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playstyle import schema as S
from playstyle.functions.measures import crawl_seconds
from playstyle.operators import cohort as C
from playstyle.operators import density, nearest
from playstyle.operators import features as FT
from playstyle.plans import inputs as I
from playstyle.session import stored


def _positions(spark: SparkSession, data_dir: str, update_at: int, max_rank: int) -> DataFrame:
    """(id, x, y, z): each cohort player's kda3 point, stored since several steps read it."""
    vector = F.col("features")
    points = I.kda3_points(spark, data_dir, update_at, max_rank)
    return stored(points.select(F.col("sid").alias("id"), *(vector[i].alias(axis) for i, axis in enumerate("xyz"))), "points")


def similar_players(spark: SparkSession, data_dir: str, n: int = 10, update_at: int = C.SNAPSHOT, max_rank: int = C.MAX_RANK) -> DataFrame:
    """The ``n`` players of the cohort whose play is most like each player's, most alike first.

    Likeness is the Euclidean distance of the unscaled kda3 features, ties by player id.
    """
    near = nearest.nearest_points(_positions(spark, data_dir, update_at, max_rank), n)
    return near.select(F.col("id").alias("sid"), "pos", F.col("near_id").alias("similar_sid"), "distance")


def rare_play_styles(
    spark: SparkSession, data_dir: str, radius: float = 1.0, min_players: int = 5, update_at: int = C.SNAPSHOT, max_rank: int = C.MAX_RANK
) -> DataFrame:
    """The common play styles of the cohort, as many as there are, and the players who fit none.

    Players whose kda3 features lie within ``radius`` of at least ``min_players`` players,
    themselves included, make up a style together with all whom such players reach; a style
    is named by its least player id.  ``kind`` tells its ``core`` from the players at its
    ``edge`` and from ``rare`` ones.
    """
    found = density.density_groups(_positions(spark, data_dir, update_at, max_rank), radius, min_players)
    features = [F.col(axis).alias(name) for axis, name in zip("xyz", S.KDA3, strict=True)]
    return found.select(F.col("id").alias("sid"), *features, "kind", F.col("group").alias("style"))


def style_change_points(spark: SparkSession, data_dir: str, max_rank: int = C.MAX_RANK, min_crawls: int = 2) -> DataFrame:
    """The crawl from which each player plays differently, with their mean features before and after it.

    A player's crawls are split where the kda3 points lie closest to the mean of their own
    part; ``explained`` is the share of their scatter that the split removes.  Both parts
    have at least ``min_crawls`` crawls, and of equally good splits the earliest is taken.
    Players with too few complete points, or with equal ones, have no row.

    A player has one point for each crawl, so a window holds as many rows as there are crawls.
    """
    docs = I.documents(spark, data_dir, S.MEASURE_FIELDS).withColumn("updateAt", crawl_seconds(F.col("updateAt")))
    points = FT.features_per_snapshot(docs, max_rank).select("sid", F.col("updateAt").alias("crawl"), *S.KDA3).dropna()
    player = Window.partitionBy("sid")
    so_far = player.orderBy("crawl")
    points = points.select(
        "*",
        F.count("*").over(player).alias("n"),
        F.row_number().over(so_far).alias("n_before"),
        F.lead("crawl").over(so_far).alias("change_crawl"),
        *(F.avg(f).over(player).alias(f"mean_{f}") for f in S.KDA3),
        *((F.min(f).over(player) < F.max(f).over(player)).alias(f"varies_{f}") for f in S.KDA3),
    )
    # Distances from the player's mean keep the sums small, so that little is lost in their differences.
    off = {f: F.col(f) - F.col(f"mean_{f}") for f in S.KDA3}
    scatter = sum((off[f] * off[f] for f in S.KDA3[1:]), off[S.KDA3[0]] * off[S.KDA3[0]])
    points = points.select("*", F.sum(scatter).over(player).alias("whole"), *(F.sum(off[f]).over(so_far).alias(f"off_{f}") for f in S.KDA3))
    n_after = F.col("n") - F.col("n_before")
    removed = sum((F.col(f"off_{f}") * F.col(f"off_{f}") for f in S.KDA3[1:]), F.col(f"off_{S.KDA3[0]}") * F.col(f"off_{S.KDA3[0]}"))
    splits = points.filter((F.col("n_before") >= min_crawls) & (n_after >= min_crawls) & F.greatest(*(F.col(f"varies_{f}") for f in S.KDA3)))
    left = F.greatest(F.col("whole") - removed * F.col("n") / (F.col("n_before") * n_after), F.lit(0.0))
    splits = splits.withColumn("left", left).withColumn("least", F.min("left").over(player))
    # The second term allows for rounding where a split removes all scatter.
    good = splits.filter(F.col("left") <= F.col("least") * (1 + 1e-9) + F.col("whole") * 1e-13)
    sides = []
    for f, name in zip(S.KDA3, ("kda", "wards", "cs"), strict=True):
        sides.append((F.col(f"mean_{f}") + F.col(f"off_{f}") / F.col("n_before")).alias(f"{name}_before"))
        sides.append((F.col(f"mean_{f}") - F.col(f"off_{f}") / n_after).alias(f"{name}_after"))
    found = good.select("sid", "change_crawl", *sides, (1 - F.col("left") / F.col("whole")).alias("explained"))
    names = [c for c in found.columns if c != "sid"]
    return found.groupBy("sid").agg(F.min(F.struct(*names)).alias("split")).select("sid", "split.*")
