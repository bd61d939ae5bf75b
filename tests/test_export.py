"""The report job writes exactly the rows of each report, text unchanged."""

from __future__ import annotations

from deliverylens import jobs
from deliverylens.operators import reports
from deliverylens.operators.export import export_outlier_reports, read_csv, report_folder
from deliverylens.sources.store import read_store

from .compare import as_multiset


def test_written_reports_equal_the_reports(spark, odd_dir, tmp_path):
    store = read_store(spark, odd_dir)
    as_of = jobs.store_window(store).as_of
    summary = {r.report: r for r in export_outlier_reports(store, str(tmp_path), as_of).collect()}
    assert list(summary) == list(reports.REPORTS)
    folder = report_folder(str(tmp_path), as_of)
    for name in reports.REPORTS:
        want = reports.run_report(name, store, as_of)
        rows = as_multiset(tuple(r) for r in want.collect())
        assert summary[name].row_count == sum(rows.values()), name
        assert summary[name].written == (summary[name].row_count > 0)
        if summary[name].written:
            got = read_csv(spark, f"{folder}/{name}", want.schema)
            assert got.columns == want.columns
            assert as_multiset(tuple(r) for r in got.collect()) == rows, name


def test_text_survives_the_csv_round_trip(spark, tmp_path):
    # Made-up titles for the test: quotes, commas, tabs, edge spaces, a newline, empty and NULL.
    rows = [('a "quoted", title', " padded "), ("tab\there", "line\nbreak"), ("", None)]
    df = spark.createDataFrame(rows, "story_title string, pr_title string")
    from deliverylens.operators.export import write_csv

    write_csv(df, str(tmp_path / "r"))
    back = read_csv(spark, str(tmp_path / "r"), df.schema).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)
