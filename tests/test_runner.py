"""The all-reports runner writes each report once and resumes after a stop."""

from threading import Barrier

from pyspark.sql import functions as F

from deliverlens.plans import runner


def test_resume_skips_finished_reports(spark, sf0001, tmp_path):
    out = str(tmp_path / "reports")
    first = ["daily_revenue", "audience_growth"]
    runner.run_all_reports(spark, sf0001, out, names=first)
    stamps = {r["report"]: r["finished_at"] for r in runner.finished(spark, out).collect()}
    assert set(stamps) == set(first)

    # A second run over more names writes only the missing one.
    manifest = runner.run_all_reports(spark, sf0001, out, names=[*first, "delivery_time"])
    rows = {r["report"]: r for r in manifest.collect()}
    assert set(rows) == {*first, "delivery_time"}
    assert all(rows[n]["finished_at"] == stamps[n] for n in first)
    for name, row in rows.items():
        assert spark.read.parquet(f"{out}/{name}").count() == row["rows"]
    written = spark.read.parquet(f"{out}/daily_revenue").orderBy("date")
    expected = runner.REPORTS["daily_revenue"](runner.load_tables(spark, sf0001)).orderBy("date")
    assert written.collect() == expected.collect()
    assert manifest.filter(F.col("rows") <= 0).count() == 0


def test_every_report_is_registered():
    assert len(runner.REPORTS) >= 50


def test_reports_are_written_side_by_side(spark, sf0001, tmp_path, monkeypatch):
    """Two reports that each wait for the other to start."""
    both = Barrier(2, timeout=60)

    def report(t):
        both.wait()
        return t.products.select("product_id")

    monkeypatch.setattr(runner, "REPORTS", {"a": report, "b": report})
    assert [r["report"] for r in runner.run_all_reports(spark, sf0001, str(tmp_path / "reports")).collect()] == ["a", "b"]
