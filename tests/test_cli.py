"""The command-line runner."""

from __future__ import annotations

import os

from menulytics import jobs
from menulytics.__main__ import available_jobs, main
from tests.oracle import spark_rows


def test_every_job_is_listed_with_a_purpose():
    registry = available_jobs()
    assert "conversion_by_menu" in registry and "topic_stream" not in registry
    assert all((fn.__doc__ or "").strip() for fn in registry.values())


def test_output_is_the_job_result(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "conversion")
    main(["conversion_by_menu", sf001, "--output", out])
    assert spark_rows(spark.read.parquet(out)) == spark_rows(jobs.conversion_by_menu(spark, sf001))
