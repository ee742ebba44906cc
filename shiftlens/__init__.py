"""shiftlens: workforce and contact-centre analytics on Spark DataFrames.

Reports over activity logs, schedules, rosters, queue and dialer call records and
raw activity exports, built from composable ``DataFrame -> DataFrame`` operators.
"""

__version__ = "0.1.0"
