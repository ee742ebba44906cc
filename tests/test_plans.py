"""Physical plan checks: native operators only, no all-pairs joins, pushdown and pruning."""

import os
import re

import pytest

from helpers import plan_text
from shiftlens.catalog import JOBS

WRITING = ("ingest_", "upsert_", "stream_", "load_", "write_", "refresh_", "report_backfill", "rolling_")
REPORTS = sorted(n for n in JOBS if not n.startswith(WRITING))


@pytest.fixture(scope="module")
def tables(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_natively_without_all_pairs_joins(spark, tables, name):
    plan = plan_text(JOBS[name](spark, tables))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                     "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, operator


def test_run_date_cutoff_reaches_the_scan(spark, tables):
    from shiftlens.plans.queue import weekly_queue_metrics
    from shiftlens.sources.tables import Tables

    t = Tables(spark, tables)
    plan = plan_text(weekly_queue_metrics(t.call_center_logs, t.skill_map, "2025-06-04"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "call_timestamp" in line]
    assert pushed and "GreaterThanOrEqual(call_timestamp" in pushed[0]


def test_scans_read_only_the_columns_they_use(spark, tables):
    plan = plan_text(JOBS["campaign_outcomes"](spark, tables))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "campaign_name" in line]
    assert schemas and all("call_id" not in line for line in schemas)


def test_newest_capture_is_one_window_per_event_key(spark, tables):
    plan = plan_text(JOBS["occupancy_percentage"](spark, tables))
    assert "hashpartitioning(employee_id" in plan and "Window" in plan


def test_work_groups_from_settings_leave_captures_dealt_by_event(spark, tables):
    from shiftlens.plans.backfill import past_reports, read_settings
    from shiftlens.sources.tables import Tables

    report, _ = past_reports(Tables(spark, tables), read_settings(spark), "2025-06-01")["delivery_hours"]
    plan = plan_text(report)
    # The newest capture is found among those of one event, not among all of one activity.
    assert re.search(r"hashpartitioning\(employee_id#\w+, activity#\w+, start_time#", plan)


def test_scale_settings_apply_and_size_partitions_from_input(spark):
    from shiftlens.session import SCALE_SETTINGS, configure_for_scale, shuffle_partitions_for

    before = {key: spark.conf.get(key, None) for key in [*SCALE_SETTINGS, "spark.sql.shuffle.partitions"]}
    try:
        configure_for_scale(spark, input_bytes=100 * 1024**4)
        assert all(spark.conf.get(key) == value for key, value in SCALE_SETTINGS.items())
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == shuffle_partitions_for(100 * 1024**4) == 409_600
        assert shuffle_partitions_for(1024) == 200
        assert shuffle_partitions_for(1024**4) == 4096
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_export_blocks_are_shuffled_by_source_and_block(spark, tables):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(JOBS["export_detail_rows"](spark, tables))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(source_id")]
    by_source_alone = [line for line in shuffles if "_fill_block" not in line]
    # Only the summary, one row per block, is gathered by source.
    assert len(shuffles) - len(by_source_alone) >= 2 and len(by_source_alone) == 1
