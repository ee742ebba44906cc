"""Declared schemas of every input table, as Spark DDL.

Inputs are read with these schemas instead of inferring them, so a file with a
drifting type fails at the scan instead of deep inside a report.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

EXPORT_CELLS = [f"c{i}" for i in range(13)]

SCHEMAS: dict[str, str] = {
    "employee_info": "employee_id BIGINT, username STRING",
    "operations_info": (
        "email STRING, record_date DATE, supervisor_name STRING, team_name STRING, department STRING, "
        "company_name STRING, employment_status STRING, role_function STRING"
    ),
    "agent_info": (
        "email STRING, record_date DATE, supervisor_name STRING, team_name STRING, department STRING, "
        "organization STRING, employment_status STRING, role_function STRING"
    ),
    "adherence": (
        "employee_id BIGINT, first_name STRING, last_name STRING, day STRING, in_adherence BIGINT, "
        "non_adherence BIGINT, period TIMESTAMP_NTZ"
    ),
    "activity_log": "employee_id BIGINT, activity STRING, start_time STRING, duration BIGINT, period TIMESTAMP_NTZ",
    "planned_activity": "employee_id BIGINT, activity STRING, start_time STRING, end_time STRING, period STRING",
    "call_center_logs": (
        "contact_id BIGINT, call_timestamp TIMESTAMP_NTZ, skill STRING, speed_of_answer BIGINT, "
        "handle_time BIGINT, time_to_abandon BIGINT"
    ),
    "call_results": (
        "call_id BIGINT, call_date STRING, campaign_name STRING, termination_code STRING, "
        "total_duration_ms BIGINT, wrap_duration_ms BIGINT"
    ),
    "report_export": "source_id STRING, row_no BIGINT, " + ", ".join(f"{c} STRING" for c in EXPORT_CELLS),
    "activity_groups": "group_name STRING, team_names ARRAY<STRING>, activities ARRAY<STRING>",
    "activity_map": "activity STRING, category STRING",
    "team_departments": "team_name STRING, department STRING",
    "skill_map": "skill STRING, department STRING",
    "outcome_map": "termination_code STRING, termination_bucket STRING",
}

ROSTER_ATTRIBUTES = ["supervisor_name", "team_name", "department", "company_name", "employment_status", "role_function"]


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of an input table."""
    return StructType.fromDDL(SCHEMAS[name])
