"""Commands that query and report on feeds and warehouse tables."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from tillhouse.cli.common import (
    FEEDS_ARG,
    FRESHNESS_ARGS,
    OUTPUT_ARGS,
    WAREHOUSE_ARG,
    Command,
    argument,
    deliver,
    freshness_policy,
)
from tillhouse.metrics.definitions import METRICS
from tillhouse.metrics.slicing import OFFICIAL_METRIC_NAMES, query_metrics
from tillhouse.profiling.audit import write_audit_reports
from tillhouse.quality.checks import ERROR
from tillhouse.quality.freshness import order_freshness
from tillhouse.registry import named_queries
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import Warehouse, publish_views


def metrics(spark: SparkSession, args: Namespace) -> None:
    """Compute governed metrics from the stored star schema."""
    filters = {attribute: values for attribute, *values in args.where}
    deliver(
        query_metrics(Warehouse(spark, args.warehouse), args.metrics, args.by, filters),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query over the stored tables."""
    warehouse = Warehouse(spark, args.warehouse)
    publish_views(
        {
            name: warehouse[name]
            for name in warehouse
            if name.lower() in args.statement.lower()
        }
    )
    deliver(spark.sql(args.statement), args)


def freshness(spark: SparkSession, args: Namespace) -> bool:
    """Check the freshness of the latest order on a given day, by default at 06:00 UTC."""
    result = order_freshness(
        FeedFolder(spark, args.feeds), [args.day], freshness_policy(args)
    ).first()
    print(f"{result.outcome}: the newest order is {result.age_seconds} seconds old")
    return result.outcome != ERROR


def audit(spark: SparkSession, args: Namespace) -> None:
    """Write an audit report for each feed, and show the alerts."""
    findings_df = write_audit_reports(FeedFolder(spark, args.feeds), args.reports)
    deliver(findings_df.where("section = 'alerts'").drop("section"), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named queries on a feed folder."""
    deliver(named_queries()[args.name](spark, args.feeds), args)


COMMANDS = (
    Command(
        metrics,
        [
            WAREHOUSE_ARG,
            argument(
                "--metrics",
                "by default the six official ones",
                nargs="+",
                choices=METRICS,
                default=OFFICIAL_METRIC_NAMES,
            ),
            argument(
                "--by",
                "attributes such as channel, customer.country or period.month",
                nargs="+",
                default=[],
            ),
            argument(
                "--where",
                "an attribute and the values it may have",
                nargs="+",
                action="append",
                default=[],
            ),
            *OUTPUT_ARGS,
        ],
    ),
    Command(
        sql, [WAREHOUSE_ARG, argument("statement", "a Spark SQL query"), *OUTPUT_ARGS]
    ),
    Command(
        freshness,
        [
            FEEDS_ARG,
            argument("day", "the feed day, as yyyy-mm-dd", type=date.fromisoformat),
            *FRESHNESS_ARGS,
        ],
    ),
    Command(
        audit,
        [FEEDS_ARG, argument("reports", "the folder for the reports"), *OUTPUT_ARGS],
    ),
    Command(
        query,
        [
            argument(
                "name", "one of: %(choices)s", choices=named_queries(), metavar="name"
            ),
            FEEDS_ARG,
            *OUTPUT_ARGS,
        ],
    ),
)
