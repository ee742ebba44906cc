"""Column-level functions: parsing, calendar arithmetic, intervals, rounding, rules."""

from shiftlens.functions.classify import (
    CAMPAIGN_RULES,
    OTHER,
    TRANSFER_CODES,
    Rule,
    campaign_group,
    classify_patterns,
)
from shiftlens.functions.intervals import (
    WEEKDAY_NAMES,
    floor_to_interval,
    interval_clock_label,
    interval_fraction,
    interval_index,
    interval_start,
    minutes_between,
    us_date_text,
    weekday_name,
)
from shiftlens.functions.numeric import percent, round_half_up_ratio
from shiftlens.functions.timeparse import (
    add_seconds,
    days_back_cutoff,
    epoch_micros,
    format_clock,
    local_date,
    months_back_cutoff,
    parse_iso_date,
    parse_month_first_date,
    parse_timestamp,
    seconds_of_day,
    shift_clock,
    week_start,
    weeks_back_cutoff,
)

__all__ = [
    "CAMPAIGN_RULES",
    "OTHER",
    "TRANSFER_CODES",
    "WEEKDAY_NAMES",
    "Rule",
    "add_seconds",
    "campaign_group",
    "classify_patterns",
    "days_back_cutoff",
    "epoch_micros",
    "floor_to_interval",
    "format_clock",
    "interval_clock_label",
    "interval_fraction",
    "interval_index",
    "interval_start",
    "local_date",
    "minutes_between",
    "months_back_cutoff",
    "parse_iso_date",
    "parse_month_first_date",
    "parse_timestamp",
    "percent",
    "round_half_up_ratio",
    "seconds_of_day",
    "shift_clock",
    "us_date_text",
    "week_start",
    "weekday_name",
    "weeks_back_cutoff",
]
