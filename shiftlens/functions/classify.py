"""Rule-based classification of text values into categories.

Rules are plain data so a caller can replace them. Each rule is evaluated as a native
``CASE WHEN`` branch in rule order; the first match wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftlens.functions.columns import ColumnOrName, as_column

OTHER = "Other"


@dataclass(frozen=True)
class Rule:
    """One classification rule.

    ``kind`` is ``"like"`` (a SQL LIKE pattern on the lower-cased value, where ``_``
    matches any one character and ``%`` any run) or ``"in"`` (exact, case-sensitive
    membership in ``values``).
    """

    category: str
    kind: str
    values: tuple[str, ...]


# Outbound campaign groups in order of precedence: lower-cased name patterns, and the
# three batch campaign names matched exactly.
CAMPAIGN_RULES: tuple[Rule, ...] = (
    Rule("Lead_Tracking", "like", ("%lead_tracking%",)),
    Rule("All_Channels", "like", ("%multi_channel%",)),
    Rule("Funnel_Accounts", "like", ("funnel%",)),
    Rule("Batch_Campaigns", "in", ("Afternoon_Batch", "Morning_Batch", "Noon_Batch")),
    Rule("Manual_Outreach", "like", ("%manual%",)),
)

# Termination codes that mark a call handed to another queue; outcome reports drop them.
TRANSFER_CODES = ("Operator Transfer", "Operator Transfer (Agent Abandoned)")


def _rule_condition(value: Column, rule: Rule) -> Column:
    if rule.kind == "like":
        lowered = F.lower(value)
        cond = None
        for pattern in rule.values:
            term = lowered.like(pattern)
            cond = term if cond is None else (cond | term)
        return cond
    if rule.kind == "in":
        return value.isin(list(rule.values))
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def classify_patterns(col: ColumnOrName, rules: Sequence[Rule] = CAMPAIGN_RULES, default: str | None = OTHER) -> Column:
    """Category of the first rule that matches; NULL and unmatched values get ``default``."""
    value = as_column(col)
    expr = None
    for rule in rules:
        cond = _rule_condition(value, rule)
        expr = F.when(cond, F.lit(rule.category)) if expr is None else expr.when(cond, F.lit(rule.category))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def campaign_group(col: ColumnOrName, rules: Sequence[Rule] = CAMPAIGN_RULES) -> Column:
    """Campaign group of a campaign name, ``Other`` when no rule matches."""
    return classify_patterns(col, rules, OTHER)
