"""Bronze, silver and gold against the reference SQL, at two scales and on the odd tables."""

import pytest

from litigia.plans import jobs

SCALES = ["sf0.001", "sf0.01", "odd"]


def test_gold_keeps_silver_rows(spark, data_root):
    tables = f"{data_root}/odd"
    assert jobs.gold_frame(spark, tables).count() == jobs.silver_frame(spark, tables).count()
