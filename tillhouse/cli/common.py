"""Helpers for defining CLI commands, and the arguments they share."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality.freshness import DEFAULT_POLICY, FreshnessPolicy

Argument = tuple[str, dict]


class Command(NamedTuple):
    """A CLI subcommand. Its name and help text come from ``run``, which returns False if the job failed."""

    run: Callable[[SparkSession, Namespace], bool | None]
    arguments: Sequence[Argument]


def argument(name: str, description: str, **options) -> Argument:
    return name, {"help": description, **options}


def _parse_time_or_datetime(text: str) -> time | datetime:
    if text == "now":
        return datetime.now(UTC)
    parsed = datetime.fromisoformat(text) if "T" in text else time.fromisoformat(text)
    return parsed.replace(tzinfo=parsed.tzinfo or UTC)


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


FEEDS_ARG = argument("feeds", "the folder of raw feed tables")
WAREHOUSE_ARG = argument("warehouse", "the folder of stored tables")
DAY_ARG = argument("--day", "the feed day, as yyyy-mm-dd", type=date.fromisoformat)
FRESHNESS_ARGS = (
    argument(
        "--at",
        "when to judge: hh:mm, yyyy-mm-ddThh:mm or now",
        type=_parse_time_or_datetime,
        default=DEFAULT_POLICY.judged_at,
    ),
    argument(
        "--warn-after",
        "hours without a new order",
        type=_parse_hours,
        default=DEFAULT_POLICY.warn_after,
    ),
    argument(
        "--error-after",
        "hours without a new order",
        type=_parse_hours,
        default=DEFAULT_POLICY.error_after,
    ),
)
OUTPUT_ARGS = (
    argument(
        "--output",
        "write the whole result to this new Parquet folder instead of printing it",
    ),
    argument(
        "--rows", "how many rows to print (default: %(default)s)", type=int, default=50
    ),
)


def freshness_policy(args: Namespace) -> FreshnessPolicy:
    return FreshnessPolicy(args.at, args.warn_after, args.error_after)


def deliver(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
