"""Command-line interface with one subcommand per job.

Each subcommand is a function whose parameters become its options; those without a default are
required. Return values are printed, except streaming queries, which are awaited until they terminate.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockline.errors import DocklineError, MissingInputError
from dockline.functions.risk import DEFAULT_COSTS, RECOMMENDED_CUTOFF, ErrorCosts
from dockline.operators import audits, drift, features
from dockline.operators.classifiers import DEFAULT_BOOSTING, Boosting
from dockline.operators.feed import parse_feed_lines
from dockline.plans import (
    analysis,
    calibration,
    increments,
    model_report,
    reporting,
    scoring,
    selection,
    training,
)
from dockline.plans.database_refresh import refresh_database
from dockline.plans.load import count_loaded_rows, load_warehouse
from dockline.plans.refresh import refresh_all
from dockline.queries.catalog import all_queries
from dockline.session import build_session
from dockline.sources.database import Database
from dockline.sources.extracts import stream_extract_lines
from dockline.sources.releases import Release, current_release
from dockline.sources.tables import read_table, stream_table
from dockline.sources.warehouse import clone_warehouse, open_warehouse
from dockline.streaming import running_reports
from dockline.streaming.ingest import stage_extracts
from dockline.streaming.scoring import score_scenario_stream
from dockline.streaming.warehouse import maintain_warehouse

Outcome = DataFrame | Release | StreamingQuery | str

MAX_DISPLAY_ROWS = 50
LIVE_REPORTS = {
    "mode-scorecard": running_reports.ModeScorecard(),
    "daily-lateness": running_reports.DailyMarketLateness(),
    "score-outcomes": running_reports.ScoreOutcomes(),
}
OPTIONS = {
    "extracts": {"help": "a CSV extract, or a folder of them"},
    "inputs": {"help": "folder of input tables, such as order_feed.parquet"},
    "warehouse": {"help": "warehouse folder"},
    "snapshot": {"help": "snapshot folder"},
    "use_snapshot": {"help": "'true' reads the snapshot instead of the warehouse"},
    "model": {"help": "model folder"},
    "output": {"help": "folder to publish in"},
    "folder": {"help": "a folder that a job has published in"},
    "name": {"help": "the name of the view, query or table"},
    "statement": {"help": "Spark SQL over the KPI views"},
    "schema": {"help": "catalog schema to hold the tables and views"},
    "url": {"help": "JDBC URL"},
    "report": {"help": "which report to keep current", "choices": list(LIVE_REPORTS)},
    "every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping once caught up"
    },
    "max_rounds": {"help": "most boosting rounds (%(default)s)", "type": int},
    "cutoff": {
        "help": "probability from which a line is expedited (%(default)s)",
        "type": Decimal,
    },
    "false_alarm_cost": {
        "help": "cost of a needless expedite (%(default)s)",
        "type": int,
    },
    "missed_late_cost": {
        "help": "cost of a missed late delivery (%(default)s)",
        "type": int,
    },
}
COMMANDS: list[Callable[..., Outcome]] = []


def command(function: Callable[..., Outcome]) -> Callable[..., Outcome]:
    """Register ``function`` as a CLI subcommand."""
    COMMANDS.append(function)
    return function


@command
def refresh(
    spark: SparkSession,
    extracts: str,
    output: str,
    max_rounds: int = DEFAULT_BOOSTING.max_rounds,
) -> Outcome:
    """Load, train, analyse and export a snapshot, resuming an interrupted run."""
    return refresh_all(spark, extracts, output, Boosting(max_rounds)).summary()


@command
def load(spark: SparkSession, extracts: str, warehouse: str) -> Outcome:
    """Replace the warehouse with the contents of the CSV extracts."""
    return count_loaded_rows(load_warehouse(spark, extracts, warehouse))


@command
def append(spark: SparkSession, inputs: str, warehouse: str) -> Outcome:
    """Append new dimension members and order lines from the order feed to the warehouse."""
    before = open_warehouse(spark, warehouse)
    return audits.growth(
        before,
        increments.append_feed(read_table(spark, inputs, "order_feed"), warehouse),
    )


@command
def upsert_customers(spark: SparkSession, inputs: str, warehouse: str) -> Outcome:
    """Upsert customers from the order feed, overwriting changed records."""
    return increments.upsert_customers(
        read_table(spark, inputs, "order_feed"), warehouse
    ).release


@command
def merge_corrections(spark: SparkSession, inputs: str, warehouse: str) -> Outcome:
    """Merge the latest version of each order line from the order feed into the warehouse."""
    return increments.merge_corrections(
        read_table(spark, inputs, "order_feed"), warehouse
    ).release


@command
def track_customers(
    spark: SparkSession, inputs: str, warehouse: str, output: str
) -> Outcome:
    """Update each customer's segment and address history from the order feed."""
    return increments.record_customer_history(
        read_table(spark, inputs, "order_feed"), warehouse, output
    )


@command
def clone(spark: SparkSession, warehouse: str, output: str) -> Outcome:
    """Create a shallow, copy-on-write clone of the warehouse."""
    return clone_warehouse(spark, warehouse, output).release


@command
def audit(spark: SparkSession, warehouse: str) -> Outcome:
    """Validate the warehouse against its key constraints."""
    return audits.constraint_audit(open_warehouse(spark, warehouse)).orderBy(
        "table_name", "column_name"
    )


@command
def view(
    spark: SparkSession,
    name: str,
    warehouse: str | None = None,
    snapshot: str | None = None,
    use_snapshot: str | None = None,
) -> Outcome:
    """Show a KPI view, live or from the snapshot."""
    return reporting.DashboardSource(spark, warehouse, snapshot, use_snapshot).view(
        name
    )


@command
def sql(spark: SparkSession, warehouse: str, statement: str) -> Outcome:
    """Run SQL against the six KPI views."""
    reporting.publish_views(spark, warehouse)
    return spark.sql(statement)


@command
def publish_catalog(spark: SparkSession, warehouse: str, schema: str) -> Outcome:
    """Register the tables and KPI views in the session catalog, where they reflect subsequent loads."""
    reporting.publish_catalog(spark, warehouse, schema)
    return (
        spark.sql(f"SHOW VIEWS IN `{schema}`")
        .filter("NOT isTemporary")
        .select("viewName")
    )


@command
def redeploy_snapshot(spark: SparkSession, warehouse: str, snapshot: str) -> Outcome:
    """Overwrite a deployed snapshot and report what changed."""
    return reporting.redeploy_snapshot(spark, warehouse, snapshot).orderBy("artifact")


@command
def export_snapshot(spark: SparkSession, warehouse: str, snapshot: str) -> Outcome:
    """Write the KPI views and value lists for dashboards."""
    return reporting.export_snapshot(spark, warehouse, snapshot)


@command
def update_demand(
    spark: SparkSession, inputs: str, warehouse: str, output: str
) -> Outcome:
    """Incrementally update the monthly demand snapshot from the order feed, initializing it if needed."""
    if not current_release(spark, output).number:
        increments.init_demand_snapshot(spark, warehouse, output)
    return increments.update_demand_snapshot(
        read_table(spark, inputs, "order_feed"), warehouse, output
    )


@command
def export_lines(spark: SparkSession, warehouse: str, output: str) -> Outcome:
    """Export one denormalized row per order line, partitioned by month."""
    return reporting.export_flat_lines(spark, warehouse, output)


@command
def copy_to_database(spark: SparkSession, warehouse: str, url: str) -> Outcome:
    """Copy the warehouse to a database, logging in as $DOCKLINE_DB_USER with $DOCKLINE_DB_PASSWORD."""
    return reporting.copy_to_database(warehouse, _get_database(spark, url))


@command
def update_database(spark: SparkSession, inputs: str, url: str, model: str) -> Outcome:
    """Append the order feed to a database warehouse and train from it, using the copy-to-database credentials."""
    return refresh_database(
        _get_database(spark, url), read_table(spark, inputs, "order_feed"), model
    )


@command
def train(
    spark: SparkSession,
    warehouse: str,
    model: str,
    max_rounds: int = DEFAULT_BOOSTING.max_rounds,
) -> Outcome:
    """Train both classifiers and save the better one."""
    return training.train_models(spark, warehouse, model, Boosting(max_rounds)).read(
        training.METRICS
    )


@command
def select_model(
    spark: SparkSession,
    warehouse: str,
    model: str,
    max_rounds: int = DEFAULT_BOOSTING.max_rounds,
) -> Outcome:
    """Select a classifier by cross-validation, refit it on all order lines and save it."""
    release = selection.select_model(spark, warehouse, model, Boosting(max_rounds))
    return release.read(selection.CROSS_VALIDATION).orderBy("candidate", "fold")


@command
def promote(
    spark: SparkSession,
    inputs: str,
    warehouse: str,
    model: str,
    max_rounds: int = DEFAULT_BOOSTING.max_rounds,
) -> Outcome:
    """Retrain with the order feed's outcomes, and promote the new classifier only if it outperforms the current one."""
    feed = read_table(spark, inputs, "order_feed")
    return selection.promote_if_better(
        feed, warehouse, model, Boosting(max_rounds)
    ).read(selection.PROMOTION)


@command
def check_drift(spark: SparkSession, inputs: str, warehouse: str) -> Outcome:
    """Measure feature drift between the training data and new lines in the order feed."""
    star = open_warehouse(spark, warehouse)
    new_features = features.new_order_features(
        parse_feed_lines(read_table(spark, inputs, "order_feed")), star["fact_orders"]
    )
    return drift.feature_drift(features.labelled_lines(star), new_features).orderBy(
        "psi", ascending=False
    )


@command
def calibrate(spark: SparkSession, inputs: str, warehouse: str, output: str) -> Outcome:
    """Fit and save a calibration for each logged model, and publish the calibrated scores."""
    return calibration.calibrate_log(
        read_table(spark, inputs, "score_log"), warehouse, output
    )


@command
def analyse(
    spark: SparkSession,
    warehouse: str,
    model: str,
    output: str,
    false_alarm_cost: int = DEFAULT_COSTS.false_alarm,
    missed_late_cost: int = DEFAULT_COSTS.missed_late,
) -> Outcome:
    """Compute the saved classifier's minimum-cost cutoff and feature importances."""
    costs = ErrorCosts(false_alarm_cost, missed_late_cost)
    return analysis.analyse_model(spark, warehouse, model, output, costs).read(
        analysis.CHEAPEST_THRESHOLD
    )


@command
def predict(
    spark: SparkSession,
    inputs: str,
    model: str,
    output: str,
    warehouse: str | None = None,
    snapshot: str | None = None,
    use_snapshot: str | None = None,
) -> Outcome:
    """Score what-if orders."""
    source = reporting.DashboardSource(spark, warehouse, snapshot, use_snapshot)
    return scoring.score_scenarios(
        read_table(spark, inputs, "order_scenarios"), source, model, output
    )


@command
def score_orders(
    spark: SparkSession,
    inputs: str,
    warehouse: str,
    model: str,
    output: str,
    cutoff: Decimal = RECOMMENDED_CUTOFF,
) -> Outcome:
    """Score the order feed's new lines and flag those to expedite."""
    return scoring.score_feed(
        read_table(spark, inputs, "order_feed"), warehouse, model, output, cutoff
    )


@command
def compare_models(
    spark: SparkSession, inputs: str, warehouse: str, output: str
) -> Outcome:
    """Evaluate the models in the score log and report the champion."""
    score_log = read_table(spark, inputs, "score_log")
    return model_report.compare_logged_models(score_log, warehouse, output).read(
        model_report.COMPARISON
    )


@command
def stream_extracts(
    spark: SparkSession, extracts: str, output: str, every: str | None = None
) -> Outcome:
    """Stage CSV extracts as they land."""
    return stage_extracts(stream_extract_lines(spark, extracts), output, every)


@command
def stream_warehouse(
    spark: SparkSession, inputs: str, warehouse: str, every: str | None = None
) -> Outcome:
    """Build and incrementally update a warehouse from the streaming order feed."""
    return maintain_warehouse(
        stream_table(spark, inputs, "order_feed"), warehouse, every
    )


@command
def stream_report(
    spark: SparkSession, report: str, inputs: str, output: str, every: str | None = None
) -> Outcome:
    """Update a live report as new rows arrive in its input tables."""
    return LIVE_REPORTS[report].follow(spark, inputs, output, every)


@command
def stream_predictions(
    spark: SparkSession,
    inputs: str,
    warehouse: str,
    model: str,
    output: str,
    every: str | None = None,
) -> Outcome:
    """Score what-if orders as they are submitted."""
    source = reporting.DashboardSource(spark, warehouse)
    return score_scenario_stream(
        stream_table(spark, inputs, "order_scenarios"), source, model, output, every
    )


@command
def query(
    spark: SparkSession, name: str, inputs: str, output: str | None = None
) -> Outcome:
    """Run a predefined query and either preview the result or publish it in full."""
    queries = all_queries()
    if name not in queries:
        raise DocklineError(
            f"There is no query named {name!r}. The queries are: {', '.join(sorted(queries))}."
        )
    result = queries[name](spark, inputs)
    if not output:
        return result
    draft = current_release(spark, output).draft()
    draft.write(name, result)
    return draft.publish()


@command
def show(spark: SparkSession, folder: str, name: str | None = None) -> Outcome:
    """Show the table paths in a folder's current release, or the rows of one table."""
    release = current_release(spark, folder)
    if not release.number:
        raise MissingInputError(f"Nothing has been published in {folder}.")
    return release.read(name) if name else release


@command
def superseded(spark: SparkSession, folder: str) -> Outcome:
    """List paths from earlier runs that the folder's current release doesn't reference."""
    return "\n".join(current_release(spark, folder).superseded())


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dockline").setLevel(logging.INFO)
    try:
        _print_result(options.pop("run")(build_session(), **options))
    except DocklineError as error:
        print(f"dockline: {error}", file=sys.stderr)
        return 1
    return 0


def _get_database(spark: SparkSession, url: str) -> Database:
    env_vars = {"user": "DOCKLINE_DB_USER", "password": "DOCKLINE_DB_PASSWORD"}
    credentials = {
        key: os.environ[env_var]
        for key, env_var in env_vars.items()
        if env_var in os.environ
    }
    return Database(spark, url, credentials)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dockline", description="Delivery-performance analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in COMMANDS:
        summary = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=function)
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            arg_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **OPTIONS[parameter.name],
                **arg_kwargs,
            )
    return parser


def _print_result(outcome: Outcome) -> None:
    match outcome:
        case DataFrame():
            outcome.show(MAX_DISPLAY_ROWS, truncate=False)
        case Release():
            paths = {name: outcome.paths(name) for name in sorted(outcome.entries)}
            print(json.dumps({"release": outcome.number, "paths": paths}, indent=2))
        case StreamingQuery():
            outcome.awaitTermination()
        case str():
            print(outcome)
