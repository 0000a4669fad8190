"""Every job with reference SQL returns the same rows as DuckDB running that
SQL over the same tables, on the smallest scale and on the odd tables (nulls,
repeated rows and repeated keys)."""

import os

import pytest

from compare import assert_same_rows
from matchday.plans import jobs
from matchday.reference_sql import REFERENCE_SQL

# Streaming jobs are checked over several arriving files in test_streaming.
NAMES = sorted(n for n in REFERENCE_SQL if hasattr(jobs, n))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), REFERENCE_SQL[name], folder)
