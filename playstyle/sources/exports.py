"""Parsing of raw JSON-lines document exports.

Each line is parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps the parse inside the JVM and gives typed access to every field by path.
Extended-JSON number wrappers (``{"$numberInt": "12"}``, ``{"$numberLong":
"1570936560"}``) and quoted ranks are unwrapped with expressions, and every
line is classified as accepted or rejected with a reason in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstyle import schema as S

# Extended-JSON wrappers accepted for numbers, in the order they are tried.
NUMBER_WRAPPERS = ("$numberInt", "$numberLong")
REJECT_REASONS = ("empty", "malformed", "wrong_type")
GAME_VALUE_FIELDS = ("kill", "death", "assist", "wards", "cs", "length")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f'$["{name}"]', "variant")


def _json(x: Column) -> Column:
    """JSON text of a variant value; its first character tells the kind of value."""
    return F.to_json(x)


def _is_missing(x: Column) -> Column:
    """Absent field (SQL NULL) or JSON null."""
    return x.isNull() | F.coalesce(F.is_variant_null(x), F.lit(False))


def _number(x: Column, target: str, t: Column | None = None, may_be_quoted: bool = False) -> tuple[Column, Column]:
    """(value, ok) of a numeric field: a JSON integer, a wrapper or, where allowed, a quoted integer.

    ``ok`` is false when the field is present, not null and none of the accepted
    forms yields a ``target`` value (text, a fraction, an out-of-range value).
    ``t`` is the value's JSON text when it was already computed.
    """
    t = _json(x) if t is None else t
    direct = F.when(t.rlike("^-?[0-9]+$"), t.try_cast(target))
    quoted = F.when(t.startswith('"') & F.lit(may_be_quoted), F.try_variant_get(x, "$", "string").try_cast(target))
    wrapped = None
    for w in NUMBER_WRAPPERS:
        text = F.try_variant_get(x, f'$["{w}"]', "string").try_cast(target)
        wrapped = text if wrapped is None else F.coalesce(wrapped, text)
    value = F.when(~_is_missing(x), F.coalesce(direct, quoted, F.when(t.startswith("{"), wrapped)))
    ok = _is_missing(x) | value.isNotNull()
    return value, ok


def _string(x: Column, t: Column | None = None) -> tuple[Column, Column]:
    """(value, ok) of a text field: a JSON string; numbers and containers are the wrong kind."""
    is_text = (_json(x) if t is None else t).startswith('"')
    value = F.when(is_text, F.try_variant_get(x, "$", "string"))
    ok = _is_missing(x) | F.coalesce(is_text, F.lit(False))
    return value, ok


def _oid(x: Column) -> tuple[Column, Column]:
    """(value, ok) of ``_id``: ``{"$oid": h}`` gives h; a plain string is taken as is."""
    t = _json(x)
    wrapped = F.try_variant_get(x, '$["$oid"]', "string")
    value = F.when(t.startswith('"'), F.try_variant_get(x, "$", "string")).when(t.startswith("{"), wrapped)
    ok = _is_missing(x) | value.isNotNull()
    return value, ok


def _entry_fields(g: Column) -> Column:
    """One games entry split into its field values (still variants) and their JSON
    texts, each computed once."""
    names = ("gid", *GAME_VALUE_FIELDS)
    return F.struct(
        _is_missing(g).alias("missing"),
        F.schema_of_variant(g).startswith("OBJECT").alias("is_object"),
        *[_field(g, name).alias(name) for name in names],
        *[_json(_field(g, name)).alias(f"{name}_json") for name in names],
    )


def _entry(e: Column) -> Column:
    """(entry, ok) of one split games entry; a JSON null entry is a NULL struct."""
    gid, ok = _string(e["gid"], e["gid_json"])
    fields = [gid.alias("gid")]
    for name in GAME_VALUE_FIELDS:
        val, val_ok = _number(e[name], "int", e[f"{name}_json"])
        fields.append(val.alias(name))
        ok = ok & val_ok
    entry = F.when(~e["missing"], F.struct(*fields))
    return F.struct(entry.alias("e"), (e["missing"] | (e["is_object"] & ok)).alias("ok"))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse every export line and classify it.

    Output: line_id, export_file, reason (NULL for an accepted line) and the
    document fields oid, sid, sname, rank, updateAt and games.  Rejection
    reasons: 'empty' (only blanks), 'malformed' (not one complete JSON object)
    and 'wrong_type' (a known field holds a value of the wrong kind).

    The parse runs in stages so that every variant lookup is evaluated once:
    the line is parsed, the top-level fields are extracted, each games entry is
    split into its fields, and only then are values converted and checked.
    The kind of a value (text, integer, object) is read from the first
    character of its JSON text, which is cheap for the small scalar values.
    """
    text = F.trim(F.col("line"), F.lit(" \t\r\n\f"))
    # The line is parsed inside a list that ends with its length.  Text after the first
    # object either breaks the list or makes it longer than two.
    listed = F.concat(F.lit("["), text, F.lit(","), F.length(text).cast("string"), F.lit("]"))
    parsed = lines.select("line_id", "export_file", text.alias("_text"), F.try_parse_json(listed).alias("_list"))
    parsed = parsed.select(
        "line_id",
        "export_file",
        "_text",
        F.try_variant_get("_list", "$[0]", "variant").alias("_v"),
        (F.try_variant_get("_list", "$[1]", "variant").isNotNull() & F.try_variant_get("_list", "$[2]", "variant").isNull()).alias("_whole"),
    )
    doc = F.col("_v")
    fields = parsed.select(
        "line_id",
        "export_file",
        "_text",
        (F.col("_whole") & F.col("_text").startswith("{")).alias("_is_object"),
        *[_field(doc, name).alias(f"_{name}") for name in ("_id", "sid", "sname", "rank", "updateAt", "games")],
        F.try_variant_get(doc, '$["games"]', "array<variant>").alias("_items"),
    )
    split = fields.withColumn("_entries", F.transform(F.col("_items"), _entry_fields)).drop("_items")
    converted = split.withColumn("_entries", F.transform(F.col("_entries"), _entry))
    oid, oid_ok = _oid(F.col("__id"))
    sid, sid_ok = _string(F.col("_sid"))
    sname, sname_ok = _string(F.col("_sname"))
    rank, rank_ok = _number(F.col("_rank"), "int", may_be_quoted=True)
    update_at, upd_ok = _number(F.col("_updateAt"), "bigint")
    entries = F.col("_entries")
    games_missing = _is_missing(F.col("_games"))
    games = F.when(~games_missing, F.transform(entries, lambda e: e["e"]))
    games_ok = games_missing | (entries.isNotNull() & F.coalesce(F.forall(entries, lambda e: e["ok"]), F.lit(True)))
    fields_ok = oid_ok & sid_ok & sname_ok & rank_ok & upd_ok & games_ok
    reason = (
        F.when(F.col("_text") == "", F.lit("empty"))
        .when(~F.col("_is_object"), F.lit("malformed"))
        .when(~fields_ok, F.lit("wrong_type"))
    )
    return converted.select(
        "line_id",
        "export_file",
        reason.alias("reason"),
        oid.alias("oid"),
        sid.alias("sid"),
        sname.alias("sname"),
        rank.alias("rank"),
        update_at.alias("updateAt"),
        games.cast(S.document_schema()["games"].dataType).alias("games"),
    )


DOCUMENT_COLUMNS = ("line_id", "oid", "sid", "sname", "rank", "updateAt", "games")


def _rows_where(parsed: DataFrame, keep: Column, columns, otherwise: Column | None = None) -> DataFrame:
    """``columns`` of the rows of ``parsed`` where ``keep`` holds.

    The rows are selected by exploding a zero- or one-element list instead of a
    filter: the optimizer would push a filter below the parse stages and, by
    inlining them, run the whole parse twice.  ``otherwise`` replaces the empty
    list for rows that are not kept (``raise_error`` in strict mode).
    """
    one = F.array(F.struct(*columns))
    rows = F.when(keep, one) if otherwise is None else F.when(keep, one).otherwise(otherwise)
    return parsed.select(F.explode(rows).alias("_row")).select(*[F.col("_row")[c].alias(c) for c in columns])


def accepted_documents(parsed: DataFrame) -> DataFrame:
    """Accepted lines as typed documents (line_id, oid and the document fields)."""
    return _rows_where(parsed, F.col("reason").isNull(), DOCUMENT_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their file and reason: the quarantine."""
    return _rows_where(parsed, F.col("reason").isNotNull(), ("line_id", "export_file", "reason"))


def strict_documents(parsed: DataFrame) -> DataFrame:
    """Accepted lines as documents; the job fails on the first rejected line."""
    failure = F.raise_error(F.concat(F.lit("rejected export line "), F.col("line_id").cast("string")))
    return _rows_where(parsed, F.col("reason").isNull(), DOCUMENT_COLUMNS, failure)


def ingest_export_documents(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed documents of the accepted lines; with ``strict`` a rejected line fails the job."""
    parsed = parse_export_lines(lines)
    return strict_documents(parsed) if strict else accepted_documents(parsed)


def as_player_documents(docs: DataFrame) -> DataFrame:
    """Parsed export documents in the stored-document layout (``line_id`` stands for doc_id)."""
    return docs.select(F.col("line_id").alias("doc_id"), "sid", "sname", "rank", "updateAt", "games")
