"""Parsing landed CSV files that arrive as one row per text line.

``feed_lines`` holds (file_name, received_at, line_no, line). Line 1 of each
file is its header, so columns bind by name per file: the header row of each
file is joined to that file's data lines, and every field is located with
``array_position`` on the header. All parsing is JVM-side regular
expressions and casts; nothing leaves Spark.

Rules: a leading U+FEFF and one trailing CR are dropped; fields are
comma-separated with double-quote quoting and doubled quotes inside; a line
whose field count differs from its header's, or that cannot be split, gives
no row; empty lines give nothing. Values are not trimmed. Null tokens become
NULL; integers, money and timestamps that do not match their strict format
become NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field values read as missing.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "<NA>"]

# One CSV field: a quoted field with doubled quotes inside, or an unquoted one.
# Possessive repeats need no stack, so a field may have any length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_LINE_OK = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# Each field preceded by a comma; the line is prefixed with one so no match is empty.
_SPLIT = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

_INT = r"^([+-]?\d+)(?:\.0*)?$"
_MONEY = r"^-?\d+(?:\.\d{1,2})?$"
_TS = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(Z|([+-])(\d{2}):(\d{2}))?$"

# Columns and types of each kind of landed file, and the columns a valid row needs.
KINDS = {
    "orders": {
        "prefix": "landing/orders/",
        "columns": [
            ("id", "bigint"),
            ("external_id", "string"),
            ("date", "timestamp"),
            ("channel", "string"),
            ("seller_id", "bigint"),
            ("status", "string"),
            ("updated_at", "timestamp"),
            ("delivered_at", "timestamp"),
        ],
        "required": ["id", "external_id", "date", "channel", "status", "updated_at"],
    },
    "order_items": {
        "prefix": "landing/order_items/",
        "columns": [
            ("order_id", "bigint"),
            ("sku", "string"),
            ("qty", "bigint"),
            ("revenue", "money"),
            ("cost", "money"),
        ],
        "required": ["order_id", "sku", "qty", "revenue", "cost"],
    },
    "sellers": {
        "prefix": "landing/sellers/",
        "columns": [("id", "bigint"), ("name", "string")],
        "required": ["id", "name"],
    },
}


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Array of unquoted fields of a CSV line, or NULL when the line cannot be split."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_SPLIT), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.replace(F.regexp_replace(f, r'^"|"$', ""), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    return F.when(F.regexp_like(line, F.lit(_LINE_OK)), unquoted)


def null_tokens(c: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    return F.when(~c.isin(list(tokens)), c)


def parse_bigint(c: Column) -> Column:
    digits = F.regexp_extract(c, _INT, 1)
    return F.when(c.rlike(_INT), digits.try_cast("bigint"))


def parse_money(c: Column) -> Column:
    return F.when(c.rlike(_MONEY), c.try_cast("decimal(18,2)"))


def parse_timestamp(c: Column) -> Column:
    """yyyy-MM-dd, 'T' or space, HH:mm:ss, optional Z or +HH:mm/-HH:mm, converted to UTC.

    The text is normalised to 'yyyy-MM-dd HH:mm:ss+HH:mm' and parsed strictly
    (impossible dates give NULL) into an instant; its microseconds since the
    epoch are added to the zone-less epoch, so the session time zone plays
    no part.
    """
    bare = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2})$"
    with_zone = F.regexp_replace(F.regexp_replace(c, "Z$", "+00:00"), bare, "$1+00:00")
    spaced = F.regexp_replace(with_zone, "T", " ")
    instant = F.try_to_timestamp(spaced, F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(c.rlike(_TS), F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch))


_PARSERS = {
    "bigint": parse_bigint,
    "money": parse_money,
    "timestamp": parse_timestamp,
    "string": lambda c: c,
}


def bind_lines(feed: DataFrame, kind: str) -> DataFrame:
    """Data lines of one kind of file with their file's header fields attached.

    Output: file_name, received_at, line_no, line, header (array), fields
    (array or NULL). Empty lines are dropped. The header table has one row
    per file; Spark broadcasts it when small and otherwise sort-merges it,
    with AQE splitting a very large file's partition.
    """
    spec = KINDS[kind]
    files = feed.where(F.col("file_name").startswith(spec["prefix"]))
    headers = files.where(F.col("line_no") == 1).select(
        "file_name",
        split_fields(_strip_cr(F.regexp_replace(F.col("line"), "^﻿", ""))).alias("header"),
    )
    data = (
        files.where(F.col("line_no") > 1)
        .withColumn("_text", _strip_cr(F.col("line")))
        .where(F.col("_text") != "")
        .withColumn("_fields", split_fields(F.col("_text")))
    )
    joined = data.join(headers, "file_name", "left")
    fields = F.col("_fields")
    fits = F.col("header").isNotNull() & (F.size(fields) == F.size(F.col("header")))
    return joined.select(
        "file_name",
        "received_at",
        "line_no",
        "line",
        "header",
        F.when(fits, fields).alias("fields"),
    )


def typed_rows(
    bound: DataFrame, kind: str, keep: Sequence[str], null_values: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Typed value of each column of a kind, bound to the header by name.

    The raw text of every column is projected first, so each typed value
    reads a column instead of repeating the header lookup.
    """
    columns = KINDS[kind]["columns"]
    raw = []
    for name, _ in columns:
        pos = F.array_position(F.col("header"), F.lit(name))
        value = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
        raw.append(null_tokens(value, null_values).alias(f"_raw_{name}"))
    staged = bound.select(*keep, *raw)
    typed = [_PARSERS[t](F.col(f"_raw_{n}")).alias(n) for n, t in columns]
    return staged.select(*keep, *typed)


def parse_feed(feed: DataFrame, kind: str, null_values: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Every non-empty data line of one kind, parsed, with a rejection reason.

    ``reason`` is NULL for a valid row, 'field_count' for a line that cannot
    be split or does not fit its header, else 'null:' and the required
    columns that are NULL. ``null_values`` are the field texts read as NULL.
    """
    bound = bind_lines(feed, kind)
    keep = ["file_name", "received_at", "line_no", "line", "fields"]
    typed = typed_rows(bound, kind, keep, null_values)
    missing = F.concat_ws(
        ",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in KINDS[kind]["required"]]
    )
    reason = (
        F.when(F.col("fields").isNull(), F.lit("field_count"))
        .when(missing != "", F.concat(F.lit("null:"), missing))
    )
    return typed.withColumn("reason", reason)


def csv_scan(feed: DataFrame, kind: str = "orders", null_values: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Typed rows of every splittable data line of one kind, columns bound by header name."""
    names = [n for n, _ in KINDS[kind]["columns"]]
    return parse_feed(feed, kind, null_values).where(F.col("fields").isNotNull()).select("file_name", "line_no", *names)


def valid_rows(parsed: DataFrame, kind: str) -> DataFrame:
    """Rows that pass validation, with their file's received_at."""
    names = [n for n, _ in KINDS[kind]["columns"]]
    return parsed.where(F.col("reason").isNull()).select("file_name", "received_at", "line_no", *names)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that could not be loaded, with the raw text and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def quarantine(feed: DataFrame) -> DataFrame:
    """Rejected lines of all three kinds of landed files."""
    out = None
    for kind in KINDS:
        rej = rejected_lines(parse_feed(feed, kind))
        out = rej if out is None else out.unionByName(rej)
    return out


def file_summary(feed: DataFrame) -> DataFrame:
    """Per landed file: kind, arrival, re-send flag, data lines, loaded rows and rejections by reason.

    ``data_lines`` counts non-empty lines after the header; ``loaded`` the
    lines that pass validation; ``rejected_field_count`` lines that cannot be
    split or do not fit the header; ``rejected_null`` lines missing a
    required value. Files of unknown kinds count their lines only.
    """
    parsed = None
    for kind in KINDS:
        p = parse_feed(feed, kind).select("file_name", "reason").withColumn("kind", F.lit(kind))
        parsed = p if parsed is None else parsed.unionByName(p)
    per_file = parsed.groupBy("file_name", "kind").agg(
        F.count("*").alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason") == "field_count").alias("rejected_field_count"),
        F.count_if(F.col("reason").startswith("null:")).alias("rejected_null"),
    )
    files = feed.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    return (
        files.join(per_file, "file_name", "left")
        .select(
            "file_name",
            "kind",
            "received_at",
            F.col("file_name").rlike(r"_resend\.csv$").alias("resend"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("data_lines", "loaded", "rejected_field_count", "rejected_null")],
        )
    )
