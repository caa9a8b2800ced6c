"""The CSV feed parser against a line-by-line Python version of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerline.sources import feed as feedparse
from ledgerline.sources import tables
from tests.helpers import normalize

NULLS = {"", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "<NA>"}
FIELD = re.compile(r'"(?:[^"]|"")*"|[^,"]*')
TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(Z|([+-])(\d{2}):(\d{2}))?$")


def split(line):
    fields, pos = [], 0
    while True:
        m = FIELD.match(line, pos)
        f = m.group(0)
        fields.append(f[1:-1].replace('""', '"') if f.startswith('"') else f)
        pos = m.end()
        if pos == len(line):
            return fields
        if line[pos] != ",":
            return None
        pos += 1
        if pos == len(line):
            fields.append("")
            return fields


def to_int(v):
    m = re.fullmatch(r"([+-]?\d+)(?:\.0*)?", v)
    return int(m.group(1)) if m and abs(int(m.group(1))) < 2**63 else None


def to_money(v):
    if not re.fullmatch(r"-?\d+(?:\.\d{1,2})?", v):
        return None
    d = Decimal(v)
    return d if abs(d) < Decimal(10) ** 16 else None


def to_ts(v):
    m = TS.match(v)
    if not m:
        return None
    try:
        t = dt.datetime(*[int(m.group(i)) for i in range(1, 7)])
    except ValueError:
        return None
    if m.group(8):
        sign = -1 if m.group(8) == "-" else 1
        t -= sign * dt.timedelta(hours=int(m.group(9)), minutes=int(m.group(10)))
    return t


CONVERT = {"bigint": to_int, "money": to_money, "timestamp": to_ts, "string": lambda v: v}


def python_parse(path, kind):
    spec = feedparse.KINDS[kind]
    rows = pq.read_table(path).to_pylist()
    files = {}
    for r in rows:
        if r["file_name"].startswith(spec["prefix"]):
            files.setdefault(r["file_name"], []).append(r)
    out = []
    for name, lines in files.items():
        header_line = [r for r in lines if r["line_no"] == 1]
        header = None
        if header_line:
            h = header_line[0]["line"].lstrip("﻿")
            h = h[:-1] if h.endswith("\r") else h
            header = split(h)
        for r in lines:
            if r["line_no"] <= 1:
                continue
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            if text == "":
                continue
            fields = split(text)
            if header is None or fields is None or len(fields) != len(header):
                out.append((name, r["line_no"], None, "field_count"))
                continue
            values = {}
            for col, typ in spec["columns"]:
                raw = fields[header.index(col)] if col in header else None
                raw = None if raw is None or raw in NULLS else raw
                values[col] = None if raw is None else CONVERT[typ](raw)
            missing = [c for c in spec["required"] if values[c] is None]
            reason = "null:" + ",".join(missing) if missing else None
            out.append((name, r["line_no"], tuple(values[c] for c, _ in spec["columns"]), reason))
    return out


@pytest.mark.parametrize("kind", sorted(feedparse.KINDS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_python(spark, kind, folder):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    expected = python_parse(f"{data_dir}/feed_lines.parquet", kind)
    parsed = feedparse.parse_feed(tables.feed_lines(spark, data_dir), kind)
    names = [c for c, _ in feedparse.KINDS[kind]["columns"]]
    got = [
        (r["file_name"], r["line_no"], None if r["fields"] is None else tuple(r[c] for c in names), r["reason"])
        for r in parsed.collect()
    ]
    assert normalize(got) == normalize(expected)


def test_split_rules(spark):
    # Made-up CSV lines covering quoting, empty fields and malformed input.
    lines = ['a,,b', ',a', '"x,""y""",z', 'a,"bc', 'a,"b"c', 'a,']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(feedparse.split_fields(df["line"])).collect()]
    assert got == [["a", "", "b"], ["", "a"], ['x,"y"', "z"], None, None, ["a", ""]]


def test_typed_values(spark):
    from pyspark.sql import functions as F

    values = ["17", "17.0", "+3", "-4.00", "1.5", "abc", "2024-02-29T23:59:59", "2024-02-30T10:00:00",
              "2024-03-01 10:00:00+03:00", "2024-03-01T10:00:00Z", "01.03.2024 10:00", "12.5", "-3.25"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        feedparse.parse_bigint(F.col("v")).alias("i"),
        feedparse.parse_timestamp(F.col("v")).alias("t"),
        feedparse.parse_money(F.col("v")).alias("m"),
    ).collect()
    assert [r["i"] for r in rows][:6] == [17, 17, 3, -4, None, None]
    ts = [r["t"] for r in rows]
    assert ts[6] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert ts[7] is None
    assert ts[8] == dt.datetime(2024, 3, 1, 7, 0, 0)
    assert ts[9] == dt.datetime(2024, 3, 1, 10, 0, 0)
    assert ts[10] is None
    assert [r["m"] for r in rows][11:] == [Decimal("12.50"), Decimal("-3.25")]


def test_null_values_are_a_parameter(spark):
    # Made-up feed: one orders file whose missing values are written as '-'.
    import datetime as dt2

    rows = [
        ("landing/orders/batch_1.csv", dt2.datetime(2024, 1, 1), 1, "id,external_id,date,channel,status,updated_at"),
        ("landing/orders/batch_1.csv", dt2.datetime(2024, 1, 1), 2, "1,ORD-1,2024-01-01T00:00:00,web,-,2024-01-01T01:00:00"),
    ]
    df = spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, line_no long, line string")
    default = feedparse.parse_feed(df, "orders").first()
    assert default.status == "-" and default.reason is None
    custom = feedparse.parse_feed(df, "orders", null_values=["", "-"]).first()
    assert custom.status is None and custom.reason == "null:status"
