"""Test that incremental jobs process late rows timestamped at or before the high-water mark."""

import pytest

from adcadence.catalog import JOBS
from adcadence.sources.schemas import GEO_DICTIONARY
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    land_files,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)


@pytest.mark.parametrize(
    "job, full_build",
    [
        ("ad_mart_incremental", "ad_mart_build"),
        ("user_activity_refresh_by_arrival", "user_activity_build"),
        ("signup_cohort_funnel", "signup_cohort_funnel"),
    ],
)
def test_incremental_run_with_late_rows_matches_full_build(
    spark, tmp_path, warehouse, job, full_build
):
    tables = generate_edge_case_tables(seed=5)
    for batch_index in (0, 1):
        batch = {name: rows[batch_index::2] for name, rows in tables.items()}
        batch[GEO_DICTIONARY] = [] if batch_index else tables[GEO_DICTIONARY]
        landing_dir = land_files(tmp_path / "landing", batch, str(batch_index))
        result_df = JOBS[job](spark, landing_dir, warehouse.path, cutoffs=())
    expected = fetch_sql_rows(write_tables(tmp_path / "whole", tables), full_build)
    assert_same_rows(collect_sorted_rows(result_df.drop("written_by_run")), expected)

    paths_before_rerun = sorted((tmp_path / "warehouse").rglob("*"))
    JOBS[job](spark, landing_dir, warehouse.path, cutoffs=())
    assert sorted((tmp_path / "warehouse").rglob("*")) == paths_before_rerun
