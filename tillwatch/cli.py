"""Command-line interface. Every command exits with a non-zero status on failure."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.scoring import THRESHOLD_PCT, WINDOW_ROWS, AnomalyRule
from tillwatch.jobs import daily, incremental
from tillwatch.jobs.causes import score_affected_days
from tillwatch.jobs.export import run_export
from tillwatch.jobs.uploads import LOADED, load_uploads
from tillwatch.operators.calendar import collect_distinct_dates
from tillwatch.operators.quality import EXTRACT_RULES, QualityGateRules
from tillwatch.plans import (
    chain,
    cleaning,
    data_quality,
    estimates,
    merchandise,
    modelling,
    revenue,
    store_monitoring,
    streams,
    upkeep,
    uploads,
)
from tillwatch.schemas import DELIVERIES_SCHEMA, FACT_SCHEMA
from tillwatch.session import build_session, utc_now
from tillwatch.sources.inputs import conform_to_schema
from tillwatch.sources.uploads import read_upload_files
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming import feed, sales
from tillwatch.streaming.files import read_sales_stream

log = logging.getLogger(__name__)

_QUERY_MODULES = (
    uploads,
    data_quality,
    cleaning,
    upkeep,
    chain,
    store_monitoring,
    revenue,
    merchandise,
    streams,
    estimates,
    modelling,
)

_STREAMS = {
    "ingest": sales.ingest,
    "clean": sales.start_clean_upsert_stream,
    "load-quality": feed.start_hourly_quality_stream,
    "upload-sessions": feed.start_upload_sessions_stream,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` query functions in ``tillwatch.plans``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and name[0] != "_"
        and "data_dir" in inspect.signature(function).parameters
    }


def _rule(args: argparse.Namespace) -> AnomalyRule:
    return AnomalyRule(args.window_rows, args.threshold_pct)


def _cmd_daily(spark: SparkSession, args: argparse.Namespace) -> int:
    settings = daily.Settings(
        gate=QualityGateRules(
            args.min_rows, args.max_duplicate_pct, allow_zero=not args.reject_zero
        ),
        require_known_ids=args.require_known_ids,
        rule=_rule(args),
        multiline=args.multiline,
    )
    warehouse = Warehouse(spark, args.warehouse)
    run_id = args.run_id or daily.new_run_id()
    outcomes = daily.run_daily(warehouse, args.input, run_id, settings)
    if not daily.succeeded(outcomes) and args.retry_after is not None:
        time.sleep(args.retry_after)
        outcomes = daily.run_daily(warehouse, args.input, run_id, settings)
    for outcome in outcomes:
        log.info(
            "Run %s, %s: %s after %d attempts",
            run_id,
            outcome.stage,
            outcome.status,
            outcome.attempts,
        )
    return 0 if daily.succeeded(outcomes) else 1


def _cmd_merge(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse)
    deliveries_df = conform_to_schema(spark.read.parquet(args.input), DELIVERIES_SCHEMA)
    if args.unchecked:
        incremental.merge_deliveries(warehouse, deliveries_df)
    else:
        incremental.validate_and_merge_deliveries(warehouse, deliveries_df)
    incremental.refresh_results(
        warehouse,
        warehouse.calendar.read(),
        collect_distinct_dates(deliveries_df),
        rule=_rule(args),
    )
    return 0


def _cmd_update(spark: SparkSession, args: argparse.Namespace) -> int:
    deliveries_df = conform_to_schema(spark.read.parquet(args.input), DELIVERIES_SCHEMA)
    daily.run_incremental(Warehouse(spark, args.warehouse), deliveries_df, _rule(args))
    return 0


def _cmd_release(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse)
    incremental.release_held_deliveries(
        warehouse, after_merge=partial(daily.republish, warehouse, rule=_rule(args))
    )
    return 0


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> int:
    for name, table in Warehouse(spark, args.warehouse).published().items():
        if name in (args.tables or [name]):
            log.info("Compacted %d parts of %s", len(table.compact()), name)
    return 0


def _cmd_expired(spark: SparkSession, args: argparse.Namespace) -> int:
    for table in Warehouse(spark, args.warehouse).published().values():
        for folder, size in table.expired_folders(
            utc_now() - timedelta(hours=args.keep_hours)
        ).items():
            print(f"{size}\t{(table.location / folder).path}")
    return 0


def _cmd_score_causes(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse)
    new_sales_df = conform_to_schema(spark.read.parquet(args.input), FACT_SCHEMA)
    all_sales_df = warehouse.clean.read().unionByName(new_sales_df)
    score_affected_days(
        warehouse,
        all_sales_df,
        new_sales_df,
        warehouse.calendar.read(),
        warehouse.products.read(),
    )
    return 0


def _cmd_backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse)
    affected_dates = incremental.backfill_month(
        warehouse,
        conform_to_schema(spark.read.parquet(args.input), FACT_SCHEMA),
        args.month,
    )
    incremental.refresh_results(
        warehouse, warehouse.calendar.read(), affected_dates, rule=_rule(args)
    )
    return 0


def _cmd_export(spark: SparkSession, args: argparse.Namespace) -> int:
    run_export(Warehouse(spark, args.warehouse))
    return 0


def _cmd_uploads(spark: SparkSession, args: argparse.Namespace) -> int:
    outcomes_df = load_uploads(
        Warehouse(spark, args.warehouse), read_upload_files(spark, args.input)
    )
    status_counts = dict(outcomes_df.groupBy("status").count().collect())
    log.info("Files by outcome: %s", status_counts)
    return 0 if set(status_counts) <= {LOADED} else 1


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    stream_df = read_sales_stream(
        spark, args.input, files_per_batch=args.files_per_batch
    )
    callbacks = {
        "anomalies": partial(sales.update_anomaly_results, rule=_rule(args)),
        "store-alerts": sales.update_store_alerts,
        "region-revenue": sales.update_region_revenue,
    }
    clean_options = {
        "followers": [callbacks[name] for name in args.follow],
        "into_raw": not args.skip_raw,
    }
    options = clean_options if args.job == "clean" else {}
    _STREAMS[args.job](
        stream_df, Warehouse(spark, args.warehouse), every=args.every, **options
    ).awaitTermination()
    return 0


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> int:
    query = discover_queries()[args.name]
    if args.warehouse:
        if "warehouse_dir" not in inspect.signature(query).parameters:
            log.error(
                "%s stores nothing lasting, so it takes no --warehouse", args.name
            )
            return 2
        query = partial(query, warehouse_dir=args.warehouse)
    return _output_result(query(spark, args.input), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse)
    return _output_result(
        (
            warehouse.sql(args.statement)
            if args.statement
            else upkeep.summarize_published_tables(warehouse)
        ),
        args,
    )


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Load, check, score and report daily sales."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, description: str, input_help: str | None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=handler)
        if input_help:
            subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument(
            "--warehouse",
            required=handler is not _cmd_query,
            help="folder of the stored tables",
        )
        return subparser

    daily_parser = add_command(
        "daily",
        _cmd_daily,
        "reload, check, score and publish",
        "folder of the four <table>.csv extracts",
    )
    daily_parser.add_argument(
        "--run-id", help="name of the run; give it again to resume a run that stopped"
    )
    daily_parser.add_argument(
        "--retry-after", type=float, metavar="SECONDS", help="retry a failed stage once"
    )
    daily_parser.add_argument("--min-rows", type=int, default=EXTRACT_RULES.min_rows)
    daily_parser.add_argument(
        "--max-duplicate-pct", type=float, default=EXTRACT_RULES.max_duplicate_pct
    )
    daily_parser.add_argument(
        "--reject-zero", action="store_true", help="fail on zero units or sales too"
    )
    daily_parser.add_argument(
        "--require-known-ids",
        action="store_true",
        help="fail on unlisted stores and products",
    )
    daily_parser.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        help="whether CSV fields may span lines",
    )

    deliveries_help = "Parquet sales with a delivery_date"
    update_parser = add_command(
        "update",
        _cmd_update,
        "check and merge daily deliveries, rescore and publish",
        deliveries_help,
    )
    release_parser = add_command(
        "release",
        _cmd_release,
        "merge the sound rows of held deliveries, rescore and publish",
        None,
    )
    merge_parser = add_command(
        "merge", _cmd_merge, "merge daily deliveries and rescore", deliveries_help
    )
    merge_parser.add_argument(
        "--unchecked",
        action="store_true",
        help="merge deliveries that fail the gate too",
    )

    backfill_parser = add_command(
        "backfill", _cmd_backfill, "rebuild one month and rescore", "raw Parquet sales"
    )
    backfill_parser.add_argument("--month", required=True, metavar="YYYY-MM")

    add_command(
        "export", _cmd_export, "publish the dashboard from the stored tables", None
    )
    add_command(
        "uploads",
        _cmd_uploads,
        "load the stores' own CSV files, each whole or not at all",
        "folder of uploads",
    )

    stream_parser = add_command(
        "stream",
        _stream,
        "keep a table current as files arrive",
        "folder of arriving Parquet sales",
    )
    stream_parser.add_argument("job", choices=_STREAMS)
    follow_choices = ("anomalies", "store-alerts", "region-revenue")
    stream_parser.add_argument(
        "--follow",
        nargs="+",
        choices=follow_choices,
        default=[],
        help="what else 'clean' keeps current",
    )
    stream_parser.add_argument(
        "--skip-raw",
        action="store_true",
        help="'clean' leaves the raw table to 'ingest'",
    )
    stream_parser.add_argument(
        "--every", help="keep polling at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    for command_parser in (
        daily_parser,
        update_parser,
        release_parser,
        merge_parser,
        backfill_parser,
        stream_parser,
    ):
        command_parser.add_argument(
            "--window-rows",
            type=int,
            default=WINDOW_ROWS,
            help="totals in the chain's baseline",
        )
        command_parser.add_argument(
            "--threshold-pct",
            type=float,
            default=THRESHOLD_PCT,
            help="largest normal deviation",
        )

    add_command(
        "score-causes",
        _cmd_score_causes,
        "label new store-days with the saved cause model",
        "new Parquet sales",
    )

    compact_parser = add_command(
        "compact", _cmd_compact, "fold in corrections and combine small files", None
    )
    compact_parser.add_argument(
        "tables", nargs="*", metavar="TABLE", help="by default, every table"
    )

    expired_parser = add_command(
        "expired",
        _cmd_expired,
        "list the bytes and path of each folder that is safe to delete",
        None,
    )
    expired_parser.add_argument(
        "--keep-hours",
        type=float,
        default=24,
        help="how long readers of a replaced table may take",
    )

    sql_parser = add_command("sql", _sql, "query the stored tables by name", None)
    sql_parser.add_argument(
        "statement", nargs="?", help="Spark SQL; without it, a census of the tables"
    )

    query_parser = add_command(
        "query",
        _cmd_query,
        "run a ready-made query",
        "folder of <table>.parquet inputs",
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    for report_parser in (sql_parser, query_parser):
        report_parser.add_argument(
            "--output",
            help="new folder for the result as Parquet; else the first rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    return args.action(SparkSession.getActiveSession() or build_session(), args)
