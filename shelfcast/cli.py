"""Retail demand forecasting and inventory risk on Spark."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from shelfcast.forecasting.model import BoostingConfig
from shelfcast.jobs import stages
from shelfcast.jobs.deliveries import DeliveredInputs
from shelfcast.jobs.end_to_end import RunSettings, resume_stages, run_stages
from shelfcast.jobs.forecast import ForecastRun, ForecastSettings
from shelfcast.jobs.load import load_and_merge
from shelfcast.jobs.publish import export_csv, publish_for_planners, published_timeline
from shelfcast.jobs.refresh import refresh_tables
from shelfcast.jobs.score import backfill_risk_history, publish_scores
from shelfcast.operators.planning import ALL_CATEGORIES, Selection, sku_forward_weeks
from shelfcast.operators.risk import ACTIONS
from shelfcast.plans import catalog
from shelfcast.session import build_session
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import Inputs, scan
from shelfcast.sources.schemas import MissingColumnsError
from shelfcast.sources.sinks import write_csv, write_parquet
from shelfcast.sources.stored_tables import RETENTION_SETTING
from shelfcast.streaming.live import STREAM_JOBS, LandingZone

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]

_MAX_DISPLAY_ROWS = 20
_MAX_DISPLAY_WEEKS = 1000


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the process exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if options.command is None:
        _list_queries()
        return 0
    try:
        options.command(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (FileNotFoundError, MissingColumnsError) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, where spark-submit doesn't set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *dir_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for dir_option in dir_options:
            subparser.add_argument(f"--{dir_option}", required=True, metavar="DIR")
        return subparser

    _add_run_options(add_command("run", _run_pipeline, "input", "output"))

    score = add_command("score", _score_risk, "input", "output")
    score.add_argument(
        "--forward", metavar="PATH", help="plan or forecast (default: demand_plan)"
    )
    score.add_argument(
        "--repaired", action="store_true", help="floor negative stock first"
    )

    add_command("load", _load, "input", "output")

    refresh = add_command("refresh", _refresh, "input", "output")
    refresh.add_argument(
        "--rebuild", action="store_true", help="start again from all rows"
    )

    history = add_command("history", _backfill_history, "input", "output")
    history.add_argument(
        "--issued-on", type=datetime.date.fromisoformat, action="append"
    )

    stream = add_command("stream", _stream, "input", "landing", "output")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '5 minutes'"
    )
    stream.add_argument(
        "--keep-versions",
        type=int,
        metavar="N",
        help="remove own files N writes after their use",
    )

    add_command("publish", _publish, "input", "output")
    add_command("timeline", _show_timeline, "output").add_argument(
        "--sku", required=True
    )
    add_command("export", _export, "output")

    review = add_command("review", _review, "output")
    review.add_argument("--sku", help="also show this SKU's past and forecast weeks")

    query = add_command("query", _run_query, "input")
    query.add_argument("name", choices=catalog.get_all_queries(), metavar="NAME")
    query.add_argument(
        "--to", metavar="PATH", help="write all rows, as CSV if it ends in .csv"
    )

    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--stage", choices=stages.STAGES, action="append", help="run only this"
    )
    mode.add_argument(
        "--resume", action="store_true", help="skip what a stopped run finished"
    )
    parser.add_argument(
        "--incremental", action="store_true", help="refresh instead of preparing anew"
    )

    forecast = parser.add_argument_group("forecast stage")
    forecast.add_argument(
        "--horizon", type=int, default=ForecastSettings.horizon, metavar="WEEKS"
    )
    forecast.add_argument("--trees", type=int, default=BoostingConfig.n_trees)
    forecast.add_argument(
        "--season-lag", type=int, default=1, help="the baseline's lag in weeks"
    )
    forecast.add_argument(
        "--importance", choices=["native", "permutation"], default="native"
    )
    forecast.add_argument(
        "--true-lags", action="store_true", help="use the latest actual week"
    )

    risk = parser.add_argument_group("score and plan stages")
    risk.add_argument(
        "--repaired", action="store_true", help="use cleaned stock and products"
    )
    risk.add_argument("--new-skus", action="store_true", help="score new launches too")
    risk.add_argument("--category", default=ALL_CATEGORIES)
    risk.add_argument("--action", choices=ACTIONS, action="append")
    risk.add_argument("--sku-search", default="", metavar="REGEX")


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    """Prepare, forecast, score and plan."""
    boosting = BoostingConfig(n_trees=options.trees)
    settings = RunSettings(
        ForecastSettings(
            boosting,
            options.horizon,
            options.importance,
            options.true_lags,
            options.season_lag,
        ),
        Selection(options.category, options.action, options.sku_search),
        options.repaired,
        options.new_skus,
        options.incremental,
    )
    if options.resume:
        resume_stages(spark, options.input, options.output, settings)
    else:
        run_stages(
            spark,
            options.input,
            options.output,
            options.stage or stages.STAGES,
            settings,
        )


def _score_risk(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score any plan or forecast for stockout and overstock risk."""
    inputs = _build_inputs(spark, options)
    demand_df = scan(Folder(spark, options.forward)) if options.forward else inputs.plan
    publish_scores(
        demand_df, inputs.stock, Folder(spark, options.output), options.repaired
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load delivered CSV files, for all later commands on this output folder to use."""
    load_and_merge(Inputs(spark, options.input), Folder(spark, options.output))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the stored weekly and analysis-ready tables with the latest deliveries."""
    extracts = _build_inputs(spark, options).extracts
    refresh_tables(extracts, Folder(spark, options.output), options.rebuild)


def _backfill_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the risk scores of archived plans."""
    inputs = Inputs(spark, options.input)
    output = Folder(spark, options.output)
    backfill_risk_history(inputs, output, options.issued_on)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over the files that have landed since it last ran."""
    if options.keep_versions is not None:
        spark.conf.set(RETENTION_SETTING, options.keep_versions)
    landing = LandingZone(Folder(spark, options.landing), Inputs(spark, options.input))
    job = landing.job(options.job, Folder(spark, options.output))
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the timelines, next-week list and reorder list of the last forecast."""
    publish_for_planners(_build_inputs(spark, options), Folder(spark, options.output))


def _show_timeline(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show one SKU's published past and forecast weeks."""
    timeline_df = published_timeline(Folder(spark, options.output), options.sku)
    timeline_df.orderBy("date").show(_MAX_DISPLAY_WEEKS)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the analysis-ready, weekly and forecast tables as CSV, with control totals."""
    export_csv(Folder(spark, options.output))


def _review(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the last forecast's scorecard and feature importances."""
    run = ForecastRun.latest(Folder(spark, options.output))
    run.scorecard().show(vertical=True, truncate=False)
    run.importance().orderBy("importance_rank").show()
    if options.sku is not None:
        run.forecast_vs_actual(options.sku).orderBy("date").show(_MAX_DISPLAY_WEEKS)
        sku_forward_weeks(run.forecast(), options.sku).orderBy("date").show(
            _MAX_DISPLAY_WEEKS
        )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or write them all."""
    result_df = catalog.get_all_queries()[options.name](spark, options.input)
    if options.to is None:
        result_df.show(_MAX_DISPLAY_ROWS)
    elif options.to.endswith(".csv"):
        write_csv(result_df, Folder(spark, options.to))
    else:
        write_parquet(result_df, Folder(spark, options.to))


def _build_inputs(spark: SparkSession, options: argparse.Namespace) -> Inputs:
    return DeliveredInputs(spark, options.input, Folder(spark, options.output))


def _list_queries() -> None:
    for subject in catalog.SUBJECTS:
        print(subject)
        for name, query in catalog.get_subject_queries(subject).items():
            print(f"  {name}: {inspect.getdoc(query).splitlines()[0]}")
