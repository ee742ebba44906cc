"""Command line: ``python -m shiftlens JOB TABLES_DIR [OUTPUT] [options]``.

Runs one job over the input tables under TABLES_DIR. With OUTPUT the result is
written there as Parquet, to a folder that must not exist yet; otherwise the first rows are printed. Report parameters are
options; giving one to a job that has no such parameter is an error.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shiftlens.catalog import JOBS
from shiftlens.functions.classify import Rule
from shiftlens.session import configure_for_scale
from shiftlens.sources.exports import read_report_export


def campaign_rule(text: str) -> Rule:
    """``PATTERN=GROUP`` as a rule: a LIKE pattern for lower-cased campaign names, and their group."""
    pattern, separator, group = text.rpartition("=")
    if not separator or not pattern or not group:
        raise argparse.ArgumentTypeError(f"expected PATTERN=GROUP, got {text!r}")
    return Rule(group, "like", (pattern.lower(),))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shiftlens", description=__doc__)
    parser.add_argument("job", choices=sorted([*JOBS, "read_report_export"]))
    parser.add_argument("tables_dir", help="folder of input tables (or of CSV exports for read_report_export)")
    parser.add_argument("output", nargs="?", help="new Parquet folder to write the result to")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--input-bytes", type=int, help="approximate input size, to size shuffle partitions")
    job = parser.add_argument_group("report parameters")
    job.add_argument("--as-of", help="reporting date, YYYY-MM-DD")
    job.add_argument("--days", type=int, help="days that the delivery report looks back")
    job.add_argument("--weeks", type=int, help="weeks that the queue report looks back")
    job.add_argument("--months", type=int, help="months that the adherence and campaign reports look back")
    job.add_argument("--threshold", type=int, help="seconds within which an answered call meets the service level")
    job.add_argument(
        "--report-group", dest="report_groups", action="append", metavar="GROUP",
        help="work group with a column of its own in the delivery report; repeat it for more",
    )
    job.add_argument("--minutes", type=int, help="length of an interval of the export report")
    job.add_argument("--skip-rows", type=int, help="rows before the first data row of an export")
    job.add_argument("--start", help="first scheduled day, YYYY-MM-DD")
    job.add_argument("--end", help="last scheduled day, YYYY-MM-DD")
    job.add_argument("--organization", help="organization whose schedule is reported")
    job.add_argument("--offset-hours", type=float, help="hours to move schedule clocks by")
    job.add_argument("--cutoff", help="first day that the forecast backtest predicts, YYYY-MM-DD")
    job.add_argument(
        "--campaign-rule", dest="campaign_rules", action="append", type=campaign_rule, metavar="PATTERN=GROUP",
        help="campaign group by LIKE pattern; repeat it, the first match counts",
    )
    job.add_argument("--settings", help="settings file of a backfill, see plans/report_backfill.json")
    job.add_argument("--folder", help="where a writing job keeps its tables and progress, to go on from there")
    return parser


def job_parameters(parser: argparse.ArgumentParser, args: argparse.Namespace) -> dict:
    """The report parameters that were given, checked against what the job takes."""
    general = {"job", "tables_dir", "output", "rows", "input_bytes"}
    given = {name: value for name, value in vars(args).items() if name not in general and value is not None}
    taken = inspect.signature(JOBS[args.job]).parameters if args.job in JOBS else {}
    for name in given:
        if name not in taken:
            parser.error(f"{args.job} has no parameter {name}")
    return given


def main(argv: list[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    parameters = job_parameters(parser, args)

    spark = SparkSession.builder.appName(f"shiftlens-{args.job}").getOrCreate()
    configure_for_scale(spark, args.input_bytes)
    if args.job == "read_report_export":
        result = read_report_export(spark, args.tables_dir)
    else:
        result = JOBS[args.job](spark, args.tables_dir, **parameters)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
