import os

import pytest
from pyspark.sql import functions as F

from filetools import write
from lakelayers.sources import csv


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_header_names_rules():
    assert csv.header_names("a,A,,b") == ["a0", "A1", "_c2", "b"]
    assert csv.header_names('"x y",z') == ["x y", "z"]


def test_discovery_skips_decoys_and_keeps_spaces(spark, tmp):
    write(f"{tmp}/d/orders F.csv", "k\n1\n")
    write(f"{tmp}/d/notes.txt", "k\n2\n")
    write(f"{tmp}/d/UPPER.CSV", "k\n3\n")
    write(f"{tmp}/d/sub/nested.csv", "k\n4\n")
    write(f"{tmp}/d/_hidden.csv", "k\n5\n")
    write(f"{tmp}/d/.dot.csv", "k\n6\n")
    files = csv.find_csv_files(spark, f"{tmp}/d", name_root=tmp)
    assert [f.display_name for f in files] == ["d/orders F.csv"]
    assert files[0].entry.size == 4
    assert rows(csv.read_csv_folder(spark, f"{tmp}/d").data) == [(1,)]


def test_no_csv_is_not_found(spark, tmp):
    write(f"{tmp}/d/notes.txt", "a\n")
    with pytest.raises(FileNotFoundError):
        csv.read_csv_folder(spark, f"{tmp}/d")
    with pytest.raises(FileNotFoundError):
        csv.read_csv_with_schema(spark, f"{tmp}/d", "a int")
    with pytest.raises(FileNotFoundError):
        csv.read_csv_multiline(spark, f"{tmp}/d")
    with pytest.raises(FileNotFoundError):
        csv.find_csv_files(spark, f"{tmp}/missing")


def test_header_only_file(spark, tmp):
    write(f"{tmp}/d/h.csv", "a,b\n")
    read = csv.read_csv_folder(spark, f"{tmp}/d")
    assert read.columns == ["a", "b"] and read.types == ["string", "string"]
    assert read.data.count() == 0
    assert read.rows_per_file == {"h.csv": 0}


def test_line_rules(spark, tmp):
    # Short rows pad with NULL, surplus fields drop, blank lines and copies of
    # the header are not data, a \r before \n is not data, quotes hold commas.
    text = 'a,b,c\n1,2,3\n\n4,5\na,b,c\n6,7,8,9\n   \n10,"x,y",12\r\n1,2,3\n'
    write(f"{tmp}/d/t.csv", text)
    read = csv.read_csv_folder(spark, f"{tmp}/d")
    assert read.types == ["int", "string", "int"]
    assert sorted(rows(read.data), key=repr) == sorted(
        [(1, "2", 3), (4, "5", None), (6, "7", 8), (10, "x,y", 12), (1, "2", 3)], key=repr
    )
    assert read.rows_per_file == {"t.csv": 5}


def test_unclosed_quote_runs_to_line_end(spark, tmp):
    # A quoted value split over two physical lines: each line is a record.
    write(f"{tmp}/d/q.csv", 'a,b,c\n1,"Y\n",2,3\n')
    read = csv.read_csv_folder(spark, f"{tmp}/d")
    assert sorted(rows(read.data), key=repr) == sorted([("1", "Y", None), (',2,3', None, None)], key=repr)


def test_multiline_keeps_quoted_record_whole(spark, tmp):
    write(f"{tmp}/m.csv", 'a,b,c\n1,"Y\n",2\n3,"say ""hi""",4\na,b,c\n')
    read = csv.read_csv_multiline(spark, f"{tmp}/m.csv")
    assert read.types == ["int", "string", "int"]
    assert sorted(rows(read.data)) == [(1, "Y\n", 2), (3, 'say "hi"', 4)]


def test_positional_read_requires_same_header(spark, tmp):
    write(f"{tmp}/d/a.csv", "id,x,y\n1,10,100\n")
    write(f"{tmp}/d/b.csv", "id,y,x\n2,200,20\n")
    with pytest.raises(ValueError, match="b.csv"):
        csv.read_csv_folder(spark, f"{tmp}/d")
    read = csv.read_csv_folder(spark, f"{tmp}/d", by_name=True)
    assert read.columns == ["id", "x", "y"]
    assert sorted(rows(read.data)) == [(1, 10, 100), (2, 20, 200)]


def test_by_name_widens_and_appends(spark, tmp):
    write(f"{tmp}/d/a.csv", "x,Id\n1,5\n")
    write(f"{tmp}/d/b.csv", "ID,x,extra\n6,abc,2.5\n")
    write(f"{tmp}/d/c.csv", "x\n9999999999\n")
    read = csv.read_csv_folder(spark, f"{tmp}/d", by_name=True, per_file_types=True)
    assert read.columns == ["x", "Id", "extra"]
    assert read.types == ["string", "int", "double"]
    assert sorted(rows(read.data), key=repr) == sorted(
        [("1", 5, None), ("abc", 6, 2.5), ("9999999999", None, None)], key=repr
    )
    assert read.file_schemas["c.csv"] == [("x", "bigint")]


def test_declared_schema_keeps_bad_fields_null(spark, tmp):
    write(f"{tmp}/d/a.csv", 'n,v,t\n1,"2.5",2025-01-02 03:04:05\nNA,x,bad\nn,v,t\n', newline="\n")
    read = csv.read_csv_with_schema(spark, f"{tmp}/d", "k int, val double, at timestamp")
    got = sorted(rows(read.data.select("k", "val", F.date_format("at", "yyyy-MM-dd HH:mm:ss"))), key=repr)
    assert got == sorted([(1, 2.5, "2025-01-02 03:04:05"), (None, None, None)], key=repr)


def test_split_into_more_files_changes_nothing(spark, tmp):
    header = "a,b"
    lines = [f"{i},{i * 0.5}" for i in range(40)]
    write(f"{tmp}/one/all.csv", "\n".join([header] + lines) + "\n")
    for k in range(4):
        write(f"{tmp}/many/p{k}.csv", "\n".join([header] + lines[k::4]) + "\n")
    one = csv.read_csv_folder(spark, f"{tmp}/one")
    many = csv.read_csv_folder(spark, f"{tmp}/many")
    assert one.types == many.types == ["int", "double"]
    assert sorted(rows(one.data)) == sorted(rows(many.data))


def test_empty_file_reports_zero(spark, tmp):
    write(f"{tmp}/d/a.csv", "a\n1\n")
    write(f"{tmp}/d/b.csv", "")
    read = csv.read_csv_folder(spark, f"{tmp}/d")
    assert read.rows_per_file == {"a.csv": 1, "b.csv": 0}
    assert os.path.getsize(f"{tmp}/d/b.csv") == 0


def test_header_read_is_bounded(spark, tmp, monkeypatch):
    from lakelayers.sources import fs

    monkeypatch.setattr(fs, "MAX_HEADER_BYTES", 64)
    write(f"{tmp}/d/long.csv", "x" * 200)
    write(f"{tmp}/e/ok.csv", "a,b\n1,2\n")
    with pytest.raises(ValueError, match="no line break"):
        csv.find_csv_files(spark, f"{tmp}/d")
    assert csv.find_csv_files(spark, f"{tmp}/e")[0].header == "a,b"
