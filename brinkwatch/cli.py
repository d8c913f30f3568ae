"""The command line: batch stages, streams, model fitting and ready-made analyses."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinkwatch.operators.reports import MONEY_UNITS
from brinkwatch.parameters import (
    DEFAULT_SETTINGS,
    SHOCK_SOURCES,
    WEIGHT_PRESETS,
    Settings,
    Simulation,
)
from brinkwatch.plans import (
    incremental,
    overview,
    publishing,
    refresh,
    saved_model,
    training,
)
from brinkwatch.plans.job import Job, get_chart_publication
from brinkwatch.plans.runner import find_outdated_stages, run_all, run_stages
from brinkwatch.plans.stages import IMPORT_STAGES, OPTIONAL_STAGES, STAGES
from brinkwatch.queries.catalog import discover_queries
from brinkwatch.session import build_session
from brinkwatch.sources.landing import SUPPORTED_FORMATS, write_landing_files
from brinkwatch.sources.warehouse import Warehouse
from brinkwatch.streaming import fetch_health, quarterly, quotes, statements
from brinkwatch.streaming.inbox import Inbox, await_all

STREAM_STARTERS = {
    "load": statements.start_load,
    "fetch_scoring": statements.start_fetch_scoring,
    "fetch_health": fetch_health.start_fetch_health,
    "live_z": quotes.start_live_z,
    "zone_alerts": quotes.start_zone_alerts,
    "watch_list": quarterly.start_watch_list,
}
REFRESH_FUNCTIONS = {
    "z_scores": refresh.refresh_z_scores,
    "composite_scores": refresh.refresh_composite_scores,
    "stress_results": refresh.refresh_stress_results,
}
SINGLE_STAGES = STAGES | OPTIONAL_STAGES
FIT_FUNCTIONS = {
    "curve": training.fit_curve,
    "weights": training.fit_weights,
    "event_model": training.fit_event_model,
    "scoring_model": saved_model.save_model,
}
STORED_MODEL_LOADERS = {
    "curve": training.model_with_stored_curve,
    "weights": training.model_with_stored_weights,
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _build_job(spark: SparkSession, args: argparse.Namespace) -> Job:
    settings = Settings(
        composite_model=WEIGHT_PRESETS[args.weights],
        simulation=Simulation(args.draws, args.seed),
        shock_source=args.shocks,
        histogram_scenario=args.histogram_scenario,
        compared_scenarios=tuple(args.compare),
        recovery_rate=args.recovery_rate,
    )
    job = Job.between(spark, args.input, args.warehouse, settings, args.overrides)
    if args.use_fitted:
        model = STORED_MODEL_LOADERS[args.use_fitted](
            job.warehouse, settings.composite_model
        )
        return replace(job, settings=replace(settings, composite_model=model))
    return job


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the stages that a stop left undone, or that a change of inputs or settings made out of date."""
    job = _build_job(spark, args)
    print("ran:", ", ".join(run_all(job, force=args.force)) or "nothing")
    return overview.build_risk_overview(job.warehouse).orderBy("risk_rank", "scenario")


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Say which stages are out of date and why, without running any."""
    for stage, reasons in find_outdated_stages(_build_job(spark, args)).items():
        print(f"{stage}: {', '.join(reasons)}")


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import the input folder's company-year files, quarantine null and repeated keys, and score what is stored."""
    job = _build_job(spark, args)
    run_stages(job, *IMPORT_STAGES)
    return (
        overview.summarize_import(job.warehouse)
        .groupBy("table_name", "status")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _rescore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the feed and update only the scores that it changes, as one load or quarter by quarter."""
    job = _build_job(spark, args)
    return (
        incremental.apply_load(job, args.load_end)
        if args.load_end
        else incremental.apply_quarterly_loads(job)
    )


def _rebucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the company-year tables in another number of buckets, which is the number of tasks that score them."""
    Warehouse(spark, args.warehouse).rebucket(args.buckets)


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run single stages on what the warehouse already holds."""
    run_stages(_build_job(spark, args), *(SINGLE_STAGES[name] for name in args.names))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the current statements, results and chart data as plain Parquet folders."""
    publishing.publish_results(_build_job(spark, args), args.output)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load new statements, update one result table, and show what changed."""
    return REFRESH_FUNCTIONS[args.table](_build_job(spark, args))


def _fit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit a model to the observed credit events and store it."""
    return FIT_FUNCTIONS[args.model](_build_job(spark, args))


def _lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show one company's revenue, income and stored scores by year."""
    return overview.look_up_company(
        _build_job(spark, args), args.ticker, args.unit
    ).orderBy("line_no")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep warehouse tables current from files that land in an inbox."""
    await_all(
        STREAM_STARTERS[args.name](
            _build_job(spark, args),
            Inbox(args.inbox, args.interval, args.files_per_batch),
        )
    )


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Show or export a stored table or chart dataset, or list the tables and their folders."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.table:
        charts = get_chart_publication(warehouse)
        return (charts if charts.has(args.table) else warehouse).read(args.table)
    for name, folders in sorted(warehouse.tables().items()):
        print(name, *folders)
    return None


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made analysis on an input folder."""
    return discover_queries()[args.name](spark, args.input)


def build_parser() -> argparse.ArgumentParser:
    source, store, model, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source.add_argument("--input", required=True, help="folder of input tables")
    store.add_argument(
        "--warehouse", required=True, help="folder of stored tables; created if absent"
    )
    model.add_argument(
        "--overrides",
        help="folder of tables to read in place of those in the input folder",
    )
    model.add_argument(
        "--weights",
        choices=WEIGHT_PRESETS,
        default="coded",
        help="preset of composite weights",
    )
    model.add_argument(
        "--use-fitted",
        choices=STORED_MODEL_LOADERS,
        help="apply what `fit` stored to the preset",
    )
    model.add_argument(
        "--shocks",
        choices=SHOCK_SOURCES,
        default=DEFAULT_SETTINGS.shock_source,
        help="where shocks come from",
    )
    model.add_argument(
        "--draws",
        type=int,
        default=DEFAULT_SETTINGS.simulation.draws,
        help="random shocks per scenario",
    )
    model.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.simulation.seed)
    model.add_argument(
        "--histogram-scenario", default=DEFAULT_SETTINGS.histogram_scenario
    )
    model.add_argument(
        "--compare",
        nargs="*",
        default=DEFAULT_SETTINGS.compared_scenarios,
        help="scenarios of the bar chart; none for all",
    )
    model.add_argument(
        "--recovery-rate",
        type=float,
        default=DEFAULT_SETTINGS.recovery_rate,
        help="for credit losses, 0 to 1",
    )
    output.add_argument("--rows", type=int, default=20, help="how many rows to print")
    output.add_argument(
        "--export", help="write all rows to this new folder instead of printing some"
    )
    output.add_argument(
        "--format",
        choices=SUPPORTED_FORMATS,
        default="parquet",
        help="file format of the export",
    )

    parser = argparse.ArgumentParser(
        prog="brinkwatch", description="Financial-distress analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *parents: argparse.ArgumentParser, **details
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents, **details
        )
        subparser.set_defaults(command=command)
        return subparser

    job = (source, store, model)
    add(_run, *job, output).add_argument(
        "--force", action="store_true", help="redo the stages that are up to date too"
    )
    add(_status, *job)
    add(_import, *job, output)
    add(_rescore, *job, output).add_argument(
        "--load-end",
        type=date.fromisoformat,
        help="apply the whole feed as one load, logged under this day",
    )
    add(_rebucket, store).add_argument("buckets", type=int)
    add(_stage, *job).add_argument("names", nargs="+", choices=SINGLE_STAGES)
    add(_publish, *job).add_argument(
        "--output", required=True, help="folder of the datasets; created if absent"
    )
    add(_refresh, *job, output).add_argument("table", choices=REFRESH_FUNCTIONS)
    add(_fit, *job, output).add_argument("model", choices=FIT_FUNCTIONS)
    lookup = add(_lookup, *job, output)
    lookup.add_argument("ticker")
    lookup.add_argument("--unit", choices=MONEY_UNITS, default="billions")
    stream = add(_stream, *job)
    stream.add_argument("name", choices=STREAM_STARTERS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder with one subfolder of landing files per table",
    )
    stream.add_argument(
        "--interval",
        help="keep watching at this interval, such as '1 minute'; else catch up and end",
    )
    stream.add_argument("--files-per-batch", type=int, default=Inbox.files_per_batch)
    add(_show, store, output).add_argument("table", nargs="?")
    menu = "\n".join(
        f"{name}\n    {inspect.getdoc(query)}"
        for name, query in discover_queries().items()
    )
    query = add(
        _query,
        source,
        output,
        epilog=menu,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the analyses below",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.command(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.export:
        write_landing_files(result, args.export, args.format)
    else:
        result.show(args.rows, truncate=False)
