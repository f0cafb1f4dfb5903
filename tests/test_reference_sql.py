"""Every job with reference SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from coverlens.plans import jobs
from tests.compare import assert_same_rows, reference_names, reference_sql

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sql(spark, test_data_dir, name, scale):
    folder = os.path.join(test_data_dir, scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, folder, reference_sql(name))
