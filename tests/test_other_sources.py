import gzip

import pytest

from filetools import write
from lakelayers.plans import cli, quarantine
from lakelayers.sources import parquet

LAYOUT = "id int, name string, price double, sold timestamp"


def test_malformed_lines_are_set_aside_with_the_reason(spark, tmp):
    good = ['1,"a, b",2.5,2024-01-01 00:00:00', '"2",,,', '1,"a, b",2.5,2024-01-01 00:00:00']
    bad = {"3,short": "fields", "4,x,1,2024-01-01 00:00:00,more": "fields", "5,x,NA,": "type", "9999999999,x,1,": "type"}
    bad |= {"6,x,NaN,": "type", "7,x,-inf,": "type", "8,x,1e999,": "type"}
    write(f"{tmp}/in/raw/a +%b.csv", "\n".join(["id,name,price,sold", *good, "", *bad]) + "\n")
    write(f"{tmp}/in/raw/none.csv", "id,name,price,sold\n")
    report = quarantine.load_with_quarantine(
        spark, f"{tmp}/in/raw", f"{tmp}/bronze", f"{tmp}/aside", LAYOUT, name_root=f"{tmp}/in"
    )
    assert sorted(map(tuple, report.collect())) == [("raw/a +%b.csv", 3, 7), ("raw/none.csv", 0, 0)]
    aside = parquet.read_parquet(spark, f"{tmp}/aside").collect()
    assert {r["line"]: r["reason"] for r in aside} == bad
    assert {r["file_name"] for r in aside} == {"raw/a +%b.csv"}
    loaded = parquet.read_parquet(spark, f"{tmp}/bronze").select("id", "name", "price").collect()
    assert sorted(map(tuple, loaded)) == [(1, "a, b", 2.5), (1, "a, b", 2.5), (2, None, None)]


def test_refresh_of_a_semicolon_source_from_the_command_line(spark, tmp):
    write(f"{tmp}/raw/a.csv", "id;price;n;note\n1;6.0;2;a,b\n2;5.0;0;\n")
    argv = ["full-refresh", "--source", f"{tmp}/raw", "--bronze", f"{tmp}/b", "--silver", f"{tmp}/s", "--sep", ";"]
    argv += ["--schema", "id bigint, price double, n int, note string", "--drop", "id", "--ratio", "each", "price", "n"]
    assert cli.run(spark, argv) == 0
    silver = parquet.read_parquet(spark, f"{tmp}/s")
    assert silver.columns == ["price", "n", "note", "etl_processed_at", "each"]
    assert sorted(map(tuple, silver.drop("etl_processed_at").collect())) == [(5.0, 0, None, None), (6.0, 2, "a,b", 3.0)]
