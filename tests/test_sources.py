"""Tab-separated dumps and CSV export: odd rows read and round-trip exactly."""

from __future__ import annotations

import gzip
import os

import pytest

from marquee.catalog import TITLES_SCHEMA
from marquee.sources import csv_sink, tsv


def _write_gz(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_titles_dump_reads_odd_rows(spark, scratch_root):
    # Made-up rows for the test: a leading quote, outer spaces, Cyrillic, a shifted year in
    # isAdult, junk and empty numbers, and \N nulls.
    header = "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres"
    rows = [
        'tt0000001\tmovie\t"Quoted start\t"Quoted start\t0\t1999\t\\N\t90\tDrama',
        "tt0000002\tshort\t  spaced  \tВойна\t1994\t2001\t\\N\tabc\tComedy,Drama",
        "tt0000003\t\\N\t\\N\t\\N\t\\N\t\t\\N\t\\N\t\\N",
    ]
    path = os.path.join(scratch_root, "dumps", "titles.tsv.gz")
    _write_gz(path, [header, *rows])
    got = [tuple(r) for r in tsv.read_titles_dump(spark, path).collect()]
    assert got == [
        ("tt0000001", "movie", '"Quoted start', '"Quoted start', 0, 1999, None, 90, "Drama"),
        ("tt0000002", "short", "  spaced  ", "Война", 1994, 2001, None, None, "Comedy,Drama"),
        ("tt0000003", None, None, None, None, None, None, None, None),
    ]


def test_header_named_text_scan(spark, scratch_root):
    # Made-up aka rows: types with a \x02 separator and an empty field.
    header = "titleId\tordering\ttitle\tregion\tlanguage\ttypes\tattributes\tisOriginalTitle"
    rows = ["tt0000001\t1\tA\tUS\ten\tdisplay\x02working\t\\N\t0", "tt0000001\t2\t\tXWW\t\\N\t\\N\t\\N\t1"]
    path = os.path.join(scratch_root, "dumps", "akas.tsv.gz")
    _write_gz(path, [header, *rows])
    declared = tsv.read_akas_dump(spark, path)
    named = tsv.read_dump(spark, "akas", path, header_names=True)
    assert named.columns == declared.columns
    assert [tuple(r) for r in named.collect()] == [tuple(r) for r in declared.collect()] == [
        ("tt0000001", "1", "A", "US", "en", "display\x02working", None, "0"),
        ("tt0000001", "2", None, "XWW", None, None, None, "1"),
    ]


def test_dump_round_trip(spark, scratch_root):
    rows = [
        ("tt1", "movie", '"Lead quote', " spaces ", 0, 2000, None, 100, "Drama"),
        ("tt2", None, "日本語, with comma", "≠", 1, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, TITLES_SCHEMA)
    path = os.path.join(scratch_root, "roundtrip", "titles")
    tsv.write_dump(df, path)
    tsv.write_dump(df, path)  # a second write replaces the first
    assert sorted(tuple(r) for r in tsv.read_titles_dump(spark, path).collect()) == sorted(rows)


def test_csv_export_round_trip(spark, scratch_root):
    rows = [("a,b", '"q"', " pad ", "Кино", "≠"), ("", None, "x", "", None)]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string, c5 string")
    path = os.path.join(scratch_root, "export", "t")
    assert csv_sink.export_csv(df, path) == 2
    assert csv_sink.export_csv(df.limit(1), path) == 1
    back = csv_sink.read_csv_text(spark, path, df.columns).collect()
    assert [tuple(r) for r in back] == [rows[0]]
    csv_sink.export_csv(df, path)
    assert sorted(map(tuple, csv_sink.read_csv_text(spark, path, df.columns).collect()), key=str) == sorted(rows, key=str)
    names = os.listdir(path)
    assert any(n.endswith(".csv") for n in names)
    with open(os.path.join(path, sorted(n for n in names if n.endswith(".csv"))[0]), encoding="utf-8") as f:
        assert f.readline().strip() == "c1,c2,c3,c4,c5"


def test_csv_export_errors_propagate(spark, scratch_root):
    blocker = os.path.join(scratch_root, "not-a-folder")
    with open(blocker, "w") as f:
        f.write("x")
    df = spark.createDataFrame([("a",)], "c string")
    with pytest.raises(Exception):
        csv_sink.export_csv(df, os.path.join(blocker, "inside"))


def test_text_tables_are_named_from_their_header(spark, scratch_root):
    # A made-up crew dump whose columns stand in another order.
    path = os.path.join(scratch_root, "reordered.tsv.gz")
    _write_gz(path, ["tconst\twriters\tdirectors", "tt1\tnm2\tnm1"])
    assert [tuple(r) for r in tsv.read_crew_dump(spark, path).collect()] == [("tt1", "nm1", "nm2")]
    tsv.stage_catalog_tables(spark, {"crew": path}, os.path.join(scratch_root, "reordered"), ("crew",))
    assert spark.read.parquet(os.path.join(scratch_root, "reordered", "crew.parquet")).first().directors == "nm1"


def test_exported_line_breaks_come_back(spark, scratch_root):
    path = os.path.join(scratch_root, "line-breaks")
    rows = [("a\nb", "1"), ("c", 'd "e"\n')]
    csv_sink.export_csv(spark.createDataFrame(rows, "x string, y string"), path)
    assert sorted(tuple(r) for r in csv_sink.read_csv_text(spark, path, ["x", "y"]).collect()) == rows
