"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

from basketry.__main__ import jobs, main


def test_main_writes_output(spark, small_dir, tmp_path):
    out = str(tmp_path / "growth")
    main(["monthly_sales_growth", small_dir, "--output", out])
    assert spark.read.parquet(out).count() > 0
