"""Tests that every job with a reference SQL query matches its result and the declared schema."""

import tomllib
from pathlib import Path

import pytest

from adcadence import plain_sql
from adcadence.catalog import JOBS
from tests.support import assert_matches_sql

COLUMNS = tomllib.loads(Path(__file__).with_name("result_columns.toml").read_text())


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "job", [name for name in JOBS if name in plain_sql.statements()]
)
def test_job_matches_reference_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = JOBS[job](spark, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)).split() == COLUMNS[job].split()
    assert_matches_sql(result_df, data_dir, job)
