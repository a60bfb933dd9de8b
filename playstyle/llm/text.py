"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"


def count_matches(text: Column, pattern: str) -> Column:
    """Number of matches of ``pattern`` in ``text``; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores in front if ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def set_aside(df: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """``df`` with its own columns of these names renamed, and the columns that select all of them back.

    Lets an operator add columns of these names without loss of the caller's.
    """
    renamed = {c: unused_name(df, f"own_{c}") for c in df.columns if c.lower() in names}
    return df.withColumnsRenamed(renamed), [F.col(f"`{renamed.get(c, c)}`").alias(c) for c in df.columns]


def text_key(text: Column) -> Column:
    """A key that equal texts share and different texts do not (null counts as empty)."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def schema_with(df: DataFrame, **added: T.DataType) -> T.StructType:
    """The schema of ``df`` with further columns at its end."""
    return T.StructType([*df.schema.fields, *(T.StructField(name, kind) for name, kind in added.items())])
