"""Each query against its reference SQL, on the sf0.01 and odd tables."""

import os

import pytest

from newslens import jobs
from newslens.operators import reports

from .helpers import duckdb_ordered, ordered_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_timeline_order_matches_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = ordered_rows(jobs.topic_timeline(spark, folder))
    want = duckdb_ordered(folder, reports.TOPIC_TIMELINE_SQL)
    assert got == want
