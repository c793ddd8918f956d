"""Brute-force checks over the given tables.

The raw landing area is kept as one row per line; these tests write those
lines out as files with plain Python, load them with the library, and compare
with a direct Python reading of the same lines by the load's rules.
"""

import csv as pycsv
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from lakelayers.operators import transforms
from lakelayers.sources import csv, parquet

DIGITS = re.compile(r"[+-]?[0-9]+")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def value_type(v):
    if DIGITS.fullmatch(v):
        n = int(v)
        if -(2**31) <= n < 2**31:
            return "int"
        if -(2**63) <= n < 2**63:
            return "bigint"
        return "double"
    if TS.fullmatch(v):
        try:
            dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            return "timestamp"
        except ValueError:
            return "string"
    try:
        float(v)
        return "double"
    except ValueError:
        return "string"


def column_type(values):
    kinds = {value_type(v) for v in values}
    if not kinds:
        return "string"
    if kinds <= {"int"}:
        return "int"
    if kinds <= {"int", "bigint"}:
        return "bigint"
    if kinds <= {"int", "bigint", "double"}:
        return "double"
    if kinds == {"timestamp"}:
        return "timestamp"
    return "string"


def _typed(v, t):
    if v is None:
        return None
    if t in ("int", "bigint"):
        return int(v) if DIGITS.fullmatch(v) else None
    if t == "double":
        try:
            return float(v)
        except ValueError:
            return None
    return v


def _key(v):
    if isinstance(v, float):
        return "nan" if v != v else round(v, 9)
    return v


def stage(folder_rows, target):
    for name, lines in folder_rows.items():
        path = os.path.join(target, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))


def read_lines(tables):
    t = pq.read_table(os.path.join(tables, "trip_csv_lines.parquet")).to_pandas()
    t = t.sort_values(["file_name", "line_no"])
    return {name: list(g["line"]) for name, g in t.groupby("file_name")}


def expected_yellow(files):
    chosen = {
        n: ls for n, ls in files.items()
        if n.startswith("yellow/") and "/" not in n[7:] and n.endswith(".csv") and not n[7:].startswith(("_", "."))
    }
    rows, per_file = [], {}
    for name, lines in chosen.items():
        clean = [line[:-1] if line.endswith("\r") else line for line in lines]
        header = clean[0]
        data = [line for line in clean[1:] if line.strip(" \t\r\x00") and line != header]
        per_file[name] = len(data)
        width = len(header.split(","))
        for line in data:
            fields = next(pycsv.reader([line]))[:width]
            fields += [""] * (width - len(fields))
            rows.append([f if f != "" else None for f in fields])
    return rows, per_file, header.split(",")


def test_fare_per_mile_on_odd_rows(spark, data_dir):
    bronze = parquet.read_parquet(spark, os.path.join(data_dir, "odd", "bronze_trips.parquet"))
    out = transforms.with_ratio(bronze, "fare_per_mile", "fare_amount", "trip_distance")
    for r in out.select("fare_amount", "trip_distance", "fare_per_mile").collect():
        f, d, q = r
        if f is None or d is None or d == 0:
            assert q is None
        elif f != f or d != d:
            assert q != q
        else:
            assert q == pytest.approx(f / d, nan_ok=True)
