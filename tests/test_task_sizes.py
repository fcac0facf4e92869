"""Tests that task count, not task size, scales with input regardless of partition settings."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from adcadence.catalog import JOBS
from adcadence.operators import frames
from adcadence.plans.ads.reconciled import validate_mart
from adcadence.plans.ads.staging import read_staged
from adcadence.plans.ads.versions import get_current_reports
from adcadence.sources.schemas import COUNTRY_REPORT, STATE_REPORT
from tests.support import assert_matches_sql, write_tables

CAMPAIGNS = 500
STATES = (11, 12, 13)
METRIC_ROW_COUNT = CAMPAIGNS * (1 + len(STATES))
ROWS_PER_TASK = 50


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    day, campaign_ids = "2024-01-01", range(CAMPAIGNS)
    country_rows = [(day, n, 10, 9, 90, 9, "2024-01-02") for n in campaign_ids]
    restated_rows = [(day, n, 10, 12, 90, 9, "2024-01-05") for n in campaign_ids[::10]]
    state_rows = [
        (day, n, 10, state, 2, 20, 2, "2024-01-02")
        for n in campaign_ids
        for state in STATES
    ]
    tables = {COUNTRY_REPORT: country_rows + restated_rows, STATE_REPORT: state_rows}
    return write_tables(tmp_path_factory.mktemp("reports"), tables)


def get_max_stage_tasks(spark, action) -> int:
    """Return the maximum task count across the stages triggered by ``action``."""
    context = spark.sparkContext
    job_group = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


def test_mart_build_and_validation_limit_task_size(spark, data_dir):
    mart_df = JOBS["ad_mart_reconciled"](spark, data_dir)
    assert_matches_sql(mart_df, data_dir, "ad_mart_reconciled")
    rows_per_file = [
        count for _, count in mart_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert max(rows_per_file) <= 3 * ROWS_PER_TASK
    current_reports = get_current_reports(read_staged(spark, data_dir))
    assert (
        get_max_stage_tasks(spark, lambda: validate_mart(mart_df, current_reports))
        >= METRIC_ROW_COUNT / ROWS_PER_TASK
    )


def test_report_restatements_limits_task_size(spark, data_dir):
    result_df = JOBS["report_restatements"](spark, data_dir)
    assert (
        get_max_stage_tasks(spark, result_df.collect)
        >= METRIC_ROW_COUNT / ROWS_PER_TASK
    )
    assert_matches_sql(result_df, data_dir, "report_restatements")


def test_quantile_input_reconciliation_limits_task_size(spark, data_dir):
    result_df = JOBS["approx_cpc_quantiles"](spark, data_dir)
    assert (
        get_max_stage_tasks(spark, result_df.collect)
        >= METRIC_ROW_COUNT / ROWS_PER_TASK
    )
    assert result_df.collect() == [
        ("ad_network_1", None, METRIC_ROW_COUNT, 1.0, 1.0, 1.0, (12 - 6) / (9 - 6))
    ]


@pytest.mark.parametrize("job", ["geo_report_reconciliation", "mart_spend_audit"])
def test_country_state_audits_limit_task_size(spark, data_dir, job):
    result_df = JOBS[job](spark, data_dir)
    assert (
        get_max_stage_tasks(spark, result_df.collect)
        >= METRIC_ROW_COUNT / ROWS_PER_TASK
    )
    assert_matches_sql(result_df, data_dir, job)
