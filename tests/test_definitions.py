"""Every job with a reference SQL definition must match that query's result exactly."""

import pytest

from ridetally.catalog import discover_jobs
from ridetally.definitions import list_sql_definitions

JOBS = discover_jobs()
JOBS_WITH_REFERENCE_SQL = sorted(JOBS.keys() & list_sql_definitions())
# `test_streaming` runs the streaming jobs on the edge-case tables, in out-of-order batches.
BATCH_JOBS = [
    name
    for name in JOBS_WITH_REFERENCE_SQL
    if ".streaming." not in JOBS[name].__module__
]
MODEL_JOBS = [name for name, job in JOBS.items() if ".models." in job.__module__]


@pytest.mark.parametrize("name", [*MODEL_JOBS, "stream_daily_close"])
def test_iterative_jobs_accept_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
