"""Every job by name, for the command line and for tests.

A job takes ``(spark, tables_dir)``, reads the input tables under ``tables_dir``
and returns its result as a DataFrame (jobs that write tables return what they wrote).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shiftlens.plans import activity, adherence, attendance, backfill, campaigns, daily_summaries, delivery, exports, forecast, organization, queue, refresh, roster, schedule, staffing
from shiftlens.sources import ingest
from shiftlens.streaming import streams, work_sessions

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "ingest_activity_log": ingest.ingest_activity_log_job,
    "ingest_adherence": ingest.ingest_adherence_job,
    "ingest_planned_activity": ingest.ingest_planned_activity_job,
    "ingest_call_center_logs": ingest.ingest_call_center_logs_job,
    "ingest_call_results": ingest.ingest_call_results_job,
    "load_roster_snapshots": ingest.load_roster_snapshots_job,
    "upsert_activity_captures": streams.upsert_activity_captures_job,
    "upsert_adherence_captures": streams.upsert_adherence_captures_job,
    "write_interval_report": exports.write_interval_report_job,
    "daily_queue_metrics": queue.daily_queue_metrics_job,
    "interval_call_volume": queue.interval_call_volume_job,
    "weekly_queue_metrics": queue.weekly_queue_metrics_job,
    "weekly_volume_change": queue.weekly_volume_change_job,
    "interval_queue_metrics": queue.interval_queue_metrics_job,
    "skill_departments": queue.skill_departments_job,
    "unmapped_skills": queue.unmapped_skills_job,
    "approx_handle_time_quantiles": queue.approx_handle_time_quantiles_job,
    "approx_answer_time_quantiles": queue.approx_answer_time_quantiles_job,
    "adherence_occupancy": adherence.adherence_occupancy_job,
    "adherence_occupancy_deduped": adherence.adherence_occupancy_deduped_job,
    "adherence_percentage": adherence.adherence_percentage_job,
    "occupancy_percentage": adherence.occupancy_percentage_job,
    "team_daily_adherence": adherence.team_daily_adherence_job,
    "delivery_hours": delivery.delivery_hours_job,
    "team_delivery_hours": delivery.team_delivery_hours_job,
    "tagged_activity": delivery.tagged_activity_job,
    "activity_group_coverage": delivery.activity_group_coverage_job,
    "work_group_pairs": delivery.work_group_pairs_job,
    "daily_schedule": schedule.daily_schedule_job,
    "daily_schedule_overnight": schedule.daily_schedule_overnight_job,
    "latest_schedule_version": schedule.latest_schedule_version_job,
    "schedule_start_lateness": schedule.schedule_start_lateness_job,
    "campaign_outcomes": campaigns.campaign_outcomes_job,
    "campaign_outcomes_seconds": campaigns.campaign_outcomes_seconds_job,
    "campaign_daily_outcomes": campaigns.campaign_daily_outcomes_job,
    "campaign_groups": campaigns.campaign_groups_job,
    "unmapped_campaigns": campaigns.unmapped_campaigns_job,
    "employee_daily_activity_totals": activity.employee_daily_activity_totals_job,
    "agent_day_summary": activity.agent_day_summary_job,
    "activity_intervals": activity.activity_intervals_job,
    "interval_occupancy": activity.interval_occupancy_job,
    "shift_sessions": activity.shift_sessions_job,
    "late_captures": activity.late_captures_job,
    "recapture_changes": activity.recapture_changes_job,
    "top_activity_accounts": activity.top_activity_accounts_job,
    "approx_daily_active_agents": activity.approx_daily_active_agents_job,
    "canonical_username": roster.canonical_username_job,
    "roster_gaps": roster.roster_gaps_job,
    "roster_duplicates": roster.roster_duplicates_job,
    "roster_history": roster.roster_history_job,
    "unknown_employees": roster.unknown_employees_job,
    "interval_report": exports.interval_report_job,
    "interval_report_nonempty": exports.interval_report_nonempty_job,
    "export_detail_rows": exports.export_detail_rows_job,
    "export_rejects": exports.export_rejects_job,
    "stream_activity_latest": streams.stream_activity_latest,
    "stream_adherence_latest": streams.stream_adherence_latest,
    "stream_weekly_queue_metrics": streams.stream_weekly_queue_metrics,
    "stream_interval_call_volume": streams.stream_interval_call_volume,
    "stream_delivery_hours": streams.stream_delivery_hours,
    "refresh_reports": refresh.refresh_reports,
    "weekly_agent_scorecard": attendance.weekly_agent_scorecard_job,
    "weekly_shrinkage": attendance.weekly_shrinkage_job,
    "schedule_adherence_intervals": attendance.schedule_adherence_intervals_job,
    "interval_staffing": attendance.interval_staffing_job,
    "agent_state_timeline": attendance.agent_state_timeline_job,
    "schedule_changes": schedule.schedule_changes_job,
    "peak_concurrent_calls": queue.peak_concurrent_calls_job,
    "planned_actual_pairs": attendance.planned_actual_pairs_job,
    "unusual_weeks": queue.unusual_weeks_job,
    "roster_login_matches": organization.roster_login_matches_job,
    "rolling_month_metrics": daily_summaries.rolling_month_metrics_job,
    "stream_work_sessions": work_sessions.stream_work_sessions,
    "staffing_gap": staffing.staffing_gap_job,
    "report_backfill": backfill.report_backfill,
    "employee_day_roster": organization.employee_day_roster_job,
    "organization_adherence": organization.organization_adherence_job,
    "monthly_delivery_close": organization.monthly_delivery_close_job,
    "department_utilization": organization.department_utilization_job,
    "forecast_backtest": forecast.forecast_backtest_job,
    "call_volume_forecast": forecast.call_volume_forecast_job,
    "staffing_requirement": forecast.staffing_requirement_job,
}
