"""The whole report: 45 answers written once each, row counts equal to the reference SQL, and a
rerun gives the same manifest."""

from __future__ import annotations

import os

from marquee.catalog import Catalog
from marquee.plans.report import QUESTIONS, catalog_report
from marquee.plans.sql import reference_sql
from tests.compare import duckdb_over


def test_catalog_report(spark, tiny_dir, scratch_root):
    out = os.path.join(scratch_root, "report")
    manifest = catalog_report(Catalog.from_parquet(spark, tiny_dir), out)
    rows = manifest.collect()
    assert [r.question for r in rows] == list(QUESTIONS)
    expected = dict(duckdb_over(tiny_dir).execute(reference_sql("catalog_report_counts")).fetchall())
    assert {r.question: r.row_count for r in rows} == expected
    for r in rows:
        assert os.path.isdir(r.output_path) and os.path.exists(os.path.join(r.output_path, "_SUCCESS"))
    assert os.path.isdir(os.path.join(out, "profiles", "raw", "missing"))
    again = catalog_report(Catalog.from_parquet(spark, tiny_dir), out).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in rows]


def test_catalog_report_from_dumps_with_persisted_tables(spark, tiny_dir, scratch_root):
    from marquee.catalog import CATALOG_TABLES
    from marquee.sources.tsv import write_dump

    parquet = Catalog.from_parquet(spark, tiny_dir)
    dumps = {}
    for name in CATALOG_TABLES:
        dumps[name] = os.path.join(scratch_root, "report-dumps", name)
        write_dump(parquet.table(name), dumps[name])
    out = os.path.join(scratch_root, "report-from-dumps")
    rows = catalog_report(Catalog.from_tsv(spark, dumps), out, persist=True).collect()
    expected = dict(duckdb_over(tiny_dir).execute(reference_sql("catalog_report_counts")).fetchall())
    assert {r.question: r.row_count for r in rows} == expected
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
