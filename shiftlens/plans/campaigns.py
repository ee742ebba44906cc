"""Outbound dialer reports over ``call_results``.

Campaign names are classified by ordered rules (a ``CASE WHEN`` chain evaluated in
the scan's codegen stage) and termination codes through ``outcome_map`` with a
broadcast lookup. Aggregations group by a handful of categories, so the shuffle
carries partial aggregates only.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.functions.classify import CAMPAIGN_RULES, OTHER, TRANSFER_CODES, Rule, classify_patterns
from shiftlens.functions.numeric import round_half_up_ratio
from shiftlens.functions.timeparse import months_back_cutoff, parse_iso_date
from shiftlens.operators.lookup import lookup
from shiftlens.plans.common import AsOf, resolve_as_of
from shiftlens.sources.tables import Tables


def with_campaign_group(calls: DataFrame) -> DataFrame:
    """Adds ``campaign_group``; names matching no rule, and NULL, are ``Other``."""
    return calls.withColumn("campaign_group", classify_patterns("campaign_name"))


def with_outcome(calls: DataFrame, outcome_map: DataFrame) -> DataFrame:
    """Adds ``termination_bucket`` from ``outcome_map``; unlisted codes are ``Other``."""
    return lookup(calls, "termination_code", outcome_map, "termination_code", "termination_bucket", "termination_bucket")


def countable_outcomes(
    calls: DataFrame, outcome_map: DataFrame, rules: Sequence[Rule] = CAMPAIGN_RULES
) -> DataFrame:
    """Calls that outcome reports count, with ``call_day``, ``campaign_group`` and ``termination_bucket``.

    Both durations and the termination code must be present; transfers and calls of
    campaigns matching no rule are dropped.
    """
    kept = (
        calls.withColumn("call_day", parse_iso_date("call_date"))
        .filter(
            F.col("call_day").isNotNull()
            & F.col("total_duration_ms").isNotNull()
            & F.col("wrap_duration_ms").isNotNull()
            & F.col("termination_code").isNotNull()
            & ~F.col("termination_code").isin(list(TRANSFER_CODES))
        )
    )
    group = classify_patterns("campaign_name", rules, default=None)
    grouped = kept.withColumn("campaign_group", group).filter(F.col("campaign_group").isNotNull())
    return with_outcome(grouped, outcome_map)


def campaign_outcomes(
    calls: DataFrame,
    outcome_map: DataFrame,
    as_of: AsOf = None,
    months: int = 3,
    divisor: int = 1,
    rules: Sequence[Rule] = CAMPAIGN_RULES,
) -> DataFrame:
    """Call count, share of the campaign group's calls and mean durations per group and outcome.

    Keeps calls from the first of ``as_of``'s month minus ``months`` months
    (``as_of`` defaults to the latest call date). Durations are averaged as stored and
    divided by ``divisor`` (1000 turns milliseconds into seconds); the effective
    duration is total plus wrap, added per call. All four figures are rounded half up
    to 2 places. ``rules`` name the campaign groups; the first that matches counts.
    """
    day = parse_iso_date("call_date")
    run_date = resolve_as_of(as_of, day, calls)
    recent = calls.filter(day >= months_back_cutoff(run_date, months))
    totals = (
        countable_outcomes(recent, outcome_map, rules)
        .groupBy("campaign_group", "termination_bucket")
        .agg(
            F.count(F.lit(1)).alias("call_count"),
            F.sum("total_duration_ms").alias("_total"),
            F.sum("wrap_duration_ms").alias("_wrap"),
            F.sum(F.col("total_duration_ms") + F.col("wrap_duration_ms")).alias("_effective"),
        )
    )
    group_calls = F.sum("call_count").over(Window.partitionBy("campaign_group"))
    scaled_count = F.col("call_count") * F.lit(divisor)
    return (
        totals.withColumn("_group_calls", group_calls)
        .select(
            "campaign_group",
            "termination_bucket",
            "call_count",
            round_half_up_ratio(F.col("call_count") * F.lit(100), F.col("_group_calls")).alias("pct_of_campaign_calls"),
            round_half_up_ratio(F.col("_total"), scaled_count).alias("avg_total_seconds"),
            round_half_up_ratio(F.col("_wrap"), scaled_count).alias("avg_wrap_seconds"),
            round_half_up_ratio(F.col("_effective"), scaled_count).alias("avg_effective_duration_seconds"),
        )
        .orderBy("campaign_group", F.col("avg_effective_duration_seconds").desc(), "termination_bucket")
    )


def campaign_daily_outcomes(calls: DataFrame, outcome_map: DataFrame) -> DataFrame:
    """Countable calls per call date, campaign group and termination bucket, over all dates."""
    return (
        countable_outcomes(calls, outcome_map)
        .groupBy(F.col("call_day").alias("call_date"), "campaign_group", "termination_bucket")
        .agg(F.count(F.lit(1)).alias("call_count"))
        .orderBy("call_date", "campaign_group", "termination_bucket")
    )


def campaign_groups(calls: DataFrame) -> DataFrame:
    """Group and call count of every distinct campaign name (NULL included)."""
    counts = calls.groupBy("campaign_name").agg(F.count(F.lit(1)).alias("calls"))
    return with_campaign_group(counts).select("campaign_name", "campaign_group", "calls").orderBy("campaign_name")


def unmapped_campaigns(calls: DataFrame) -> DataFrame:
    """Campaign names (NULL included) that match no campaign group rule, with call counts."""
    return (
        campaign_groups(calls)
        .filter(F.col("campaign_group") == OTHER)
        .select("campaign_name", "calls")
        .orderBy("campaign_name")
    )


def campaign_outcomes_job(
    spark: SparkSession,
    tables_dir: str,
    as_of: AsOf = None,
    campaign_rules: Sequence[Rule] = CAMPAIGN_RULES,
    months: int = 3,
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return campaign_outcomes(t.call_results, t.outcome_map, as_of, months, rules=campaign_rules)


def campaign_outcomes_seconds_job(
    spark: SparkSession,
    tables_dir: str,
    as_of: AsOf = None,
    campaign_rules: Sequence[Rule] = CAMPAIGN_RULES,
    months: int = 3,
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return campaign_outcomes(t.call_results, t.outcome_map, as_of, months, divisor=1000, rules=campaign_rules)


def campaign_daily_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return campaign_daily_outcomes(t.call_results, t.outcome_map)


def campaign_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_groups(Tables(spark, tables_dir).call_results)


def unmapped_campaigns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmapped_campaigns(Tables(spark, tables_dir).call_results)
