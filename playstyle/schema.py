"""Declared schemas of the ladder-crawl tables.

Documents are always read with these schemas, never an inferred one: inference
would turn ``updateAt`` into an int on small files and would read every nested
game field even when a job needs only a few of them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

GAME_FIELDS = ("gid", "kill", "death", "assist", "wards", "cs", "length")
COUNTER_FIELDS = ("kill", "death", "assist", "wards")
# The game fields the feature tables use: all but the game id.
MEASURE_FIELDS = ("kill", "death", "assist", "wards", "cs", "length")


def game_struct(fields=GAME_FIELDS) -> StructType:
    """Struct of one match-history entry, restricted to ``fields``.

    Parquet lets a reader ask for a subset of a struct's fields, so a job that
    never looks at ``gid`` can leave that (large) string out of the scan.
    """
    types = {"gid": StringType()}
    return StructType(
        [StructField(f, types.get(f, IntegerType()), True) for f in GAME_FIELDS if f in fields]
    )


GAME = game_struct()


def document_schema(game_fields=GAME_FIELDS, with_doc_id: bool = True) -> StructType:
    """Schema of one stored player document."""
    fields = [StructField("doc_id", LongType(), True)] if with_doc_id else []
    fields += [
        StructField("sid", StringType(), True),
        StructField("sname", StringType(), True),
        StructField("rank", IntegerType(), True),
        StructField("updateAt", LongType(), True),
        StructField("games", ArrayType(game_struct(game_fields), True), True),
    ]
    return StructType(fields)


DOCUMENT = document_schema()

PROBE = StructType(
    [
        StructField("probe_id", LongType(), True),
        StructField("sid", StringType(), True),
        StructField("kda", DoubleType(), True),
        StructField("avg_wards", DoubleType(), True),
        StructField("avg_cs_per_min", DoubleType(), True),
    ]
)

CENTRES = StructType(
    [
        StructField("centre_id", LongType(), True),
        StructField("model_name", StringType(), True),
        StructField("space", StringType(), True),
        StructField("k", IntegerType(), True),
        StructField("cluster", IntegerType(), True),
        StructField("centre", ArrayType(DoubleType(), True), True),
    ]
)

EXPORT_LINES = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("export_file", StringType(), True),
        StructField("line", StringType(), True),
    ]
)


GAME_ROLE = StructType(
    [
        StructField("role_id", LongType(), True),
        StructField("gid", StringType(), True),
        StructField("sid", StringType(), True),
        StructField("role", StringType(), True),
    ]
)


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in pairs])


# Tables kept by the streaming jobs.
EXPORT_DOCUMENT = StructType(
    [StructField("line_id", LongType(), True), StructField("oid", StringType(), True)]
    + [f for f in document_schema(with_doc_id=False).fields]
)
EXPORT_REJECT = _fields(("line_id", LongType()), ("export_file", StringType()), ("reason", StringType()))
REJECTED_GAME = _fields(("sid", StringType()), ("gid", StringType()), ("reason", StringType()))
RATE_SUM = DecimalType(22, 2)
_SUMS = (
    ("kill_sum", LongType()),
    ("death_sum", LongType()),
    ("assist_sum", LongType()),
    ("wards_sum", LongType()),
    ("rate_sum", RATE_SUM),
)
PLAYER_TOTALS = _fields(("sid", StringType()), *_SUMS, ("n_games", LongType()))
SNAPSHOT_FEATURES = _fields(
    ("updateAt", LongType()),
    ("sid", StringType()),
    ("n_games", LongType()),
    ("kda", DoubleType()),
    ("avg_wards", DoubleType()),
    ("avg_cs_per_min", DoubleType()),
    *_SUMS,
)

CRAWL_SKETCH = _fields(("crawl", LongType()), ("sketch", BinaryType()))
_COUNTERS = tuple((f, IntegerType()) for f in MEASURE_FIELDS)
GAME_AND_ROLE_UPDATE = _fields(
    ("sid", StringType()),
    ("gid", StringType()),
    ("entry", _fields(("crawl", LongType()), ("doc_id", LongType()), ("place", IntegerType()), *_COUNTERS)),
    ("known", _fields(("role_id", LongType()), ("role", StringType()))),
)
LADDER_STAY = _fields(
    ("sid", StringType()),
    ("entered", LongType()),
    ("last_crawl", LongType()),
    ("n_crawls", LongType()),
    ("best_rank", IntegerType()),
    ("left_at", LongType()),
)

# Feature spaces: the ordered columns packed into a feature vector.
KDA3 = ("kda", "avg_wards", "avg_cs_per_min")
MEAN5 = ("avg_kill", "avg_death", "avg_assist", "avg_wards", "avg_cs_per_min")
SPACES = {"kda3": KDA3, "mean5": MEAN5}
