"""Build a loan mart from a ledger export, inspect it, and run the built-in queries."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanmart.dates import as_date, month_starts
from loanmart.operators import curves
from loanmart.operators.labels import get_first_labels, summarize_labels
from loanmart.plans.deliveries import load_into_bronze
from loanmart.plans.export import export_gzip
from loanmart.plans.layers import (
    BuildReport,
    build_bronze,
    build_features,
    build_gold,
    build_silver,
)
from loanmart.plans.mart import Mart
from loanmart.plans.quarantine import validate_source
from loanmart.plans.reconciliation import reconcile
from loanmart.plans.upkeep import compact_mart, purge_customers
from loanmart.policy import BAD_DPD, COMPLETED_BEFORE, STANDARD_LABEL, LabelDefinition
from loanmart.queries.catalog import discover_queries
from loanmart.schemas import SchemaError
from loanmart.session import start_session
from loanmart.sources.ledger_csv import read_delivery_folder, read_ledger_csv
from loanmart.sources.snapshots import IncompleteSnapshotError
from loanmart.sources.tables import BYTES_PER_BATCH, CORRECTIONS, DELIVERIES, LEDGER
from loanmart.streaming.corrections import CorrectionUpsert
from loanmart.streaming.first_sightings import OutcomeMatcher, LedgerDeduplicator
from loanmart.streaming.layers import BronzeIngest, LabelFeed, MartFeed
from loanmart.streaming.monitors import ArrivalMonitor, BadRateCurve, LoanStatusMonitor

STREAM_JOBS = {
    "bronze": (BronzeIngest, DELIVERIES),
    "labels": (LabelFeed, LEDGER),
    "mart": (MartFeed, LEDGER),
    "bad-rate": (BadRateCurve, LEDGER),
    "standings": (LoanStatusMonitor, LEDGER),
    "arrivals": (ArrivalMonitor, LEDGER),
    "drop-resent": (LedgerDeduplicator, LEDGER),
    "outcomes": (OutcomeMatcher, LEDGER),
    "corrections": (CorrectionUpsert, CORRECTIONS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("loanmart").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        return args.command(args) or 0
    except (AnalysisException, SchemaError, IncompleteSnapshotError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _cmd_run(args: Namespace) -> None:
    """Build bronze, silver and gold from scratch for the given dates."""
    _print_reports(*_open_mart(args).run(_read_source(args), _resolve_dates(args)))


def _cmd_resume(args: Namespace) -> None:
    """Resume an interrupted run, skipping completed snapshots."""
    _print_reports(*_open_mart(args).resume(_read_source(args), _resolve_dates(args)))


def _cmd_refresh(args: Namespace) -> None:
    """Rebuild snapshots made stale by late-arriving rows."""
    rebuilt_dates = _open_mart(args).refresh(
        _read_source(args), _resolve_dates(args), args.by_content
    )
    print("rebuilt:", ", ".join(map(str, rebuilt_dates)) or "nothing")


def _cmd_screen(args: Namespace) -> None:
    """Validate the source and split it into valid and quarantined rows."""
    validation = validate_source(_read_source(args), args.to)
    print(
        f"{validation.passed.count()} rows passed, {validation.quarantined.count()} quarantined"
    )


def _cmd_load_files(args: Namespace) -> None:
    """Load a directory of CSV files, each with its own header, into bronze for the given dates."""
    files_df = read_delivery_folder(start_session(), args.folder)
    report = load_into_bronze(files_df, _open_mart(args).bronze, _resolve_dates(args))
    _print_reports(report.loaded)
    print(f"{report.rejected.row_count} rejected files are in {report.rejected.path}")


def _cmd_bronze(args: Namespace) -> None:
    """Ingest source rows into bronze for the given dates."""
    _print_reports(
        build_bronze(_read_source(args), _open_mart(args).bronze, _resolve_dates(args))
    )


def _cmd_silver(args: Namespace) -> None:
    """Build typed silver snapshots from bronze for the given dates."""
    mart = _open_mart(args)
    _print_reports(
        build_silver(
            mart.bronze, mart.silver, _resolve_dates(args), mart.silver_types()
        )
    )


def _cmd_gold(args: Namespace) -> None:
    """Build gold labels from silver for the given dates."""
    mart = _open_mart(args)
    _print_reports(
        build_gold(mart.silver, mart.gold, _resolve_dates(args), mart.definition)
    )


def _cmd_features(args: Namespace) -> None:
    """Build point-in-time borrower features from silver for the given dates."""
    mart = _open_mart(args)
    _print_reports(build_features(mart.silver, mart.features, _resolve_dates(args)))


def _cmd_compact(args: Namespace) -> None:
    """Compact the small files that streaming jobs write to each layer."""
    _write_or_show(
        compact_mart(_open_mart(args)).orderBy("snapshot_date", "layer"), args
    )


def _cmd_purge(args: Namespace) -> None:
    """Permanently delete borrowers last seen before a cutoff date."""
    report_df = purge_customers(_open_mart(args), args.last_seen_before)
    _write_or_show(report_df.orderBy("snapshot_date", "layer"), args)


def _cmd_status(args: Namespace) -> None:
    """Show each layer's completed snapshots and their row counts."""
    _write_or_show(
        _open_mart(args).status(_resolve_dates(args)).orderBy("snapshot_date", "layer"),
        args,
    )


def _cmd_reconcile(args: Namespace) -> int:
    """Reconcile each layer's row counts with the source, and fail on a mismatch."""
    reconciliation = reconcile(
        _read_source(args), _open_mart(args), _resolve_dates(args)
    )
    reconciliation.fates.show()
    return 0 if reconciliation.balances else 1


def _cmd_bad_rate(args: Namespace) -> None:
    """Show the bad rate of completed loans by month on book."""
    loans_df = curves.filter_completed_loans(
        _open_mart(args).silver.read(), args.started_before
    )
    if args.before_final:
        loans_df = curves.before_final(loans_df)
    _write_or_show(curves.compute_bad_rate_curve(loans_df, args.min_dpd), args)


def _cmd_labels(args: Namespace) -> None:
    """Show the label store's size, first rows and schema."""
    labels_df = _open_mart(args).gold.read()
    summarize_labels(labels_df).show()
    get_first_labels(labels_df).show()
    labels_df.printSchema()


def _cmd_export(args: Namespace) -> None:
    """Export silver and gold as gzip Parquet, skipping snapshots that are already exported."""
    mart = _open_mart(args)
    for store in (mart.silver, mart.gold):
        export = export_gzip(store, f"{args.to}/{store.layer.name}")
        print(f"{export.path} holds {len(export.dates())} snapshots")


def _cmd_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _cmd_query(args: Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    _write_or_show(discover_queries()[args.name](start_session(), args.data), args)


def _cmd_stream(args: Namespace) -> None:
    """Run a streaming job on the data that has arrived since its last run."""
    job_cls, table = STREAM_JOBS[args.job]
    spark = start_session()
    batch_bytes = (
        LedgerDeduplicator.batch_bytes(spark)
        if job_cls is LedgerDeduplicator
        else BYTES_PER_BATCH
    )
    job = job_cls(table.stream(spark, args.data, batch_bytes), args.to)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up().show(truncate=40)


def _open_mart(args: Namespace) -> Mart:
    spark = start_session()
    definition = LabelDefinition(args.min_dpd, args.at_mob)
    extra_schema = StructType.fromDDL(args.types) if args.types else []
    extra_types = {field.name: field.dataType for field in extra_schema}
    return Mart(spark, args.mart, definition, extra_types, infer_types=True)


def _read_source(args: Namespace) -> DataFrame:
    return read_ledger_csv(start_session(), args.source, args.multiline)


def _resolve_dates(args: Namespace) -> list[date]:
    return args.date or month_starts(*args.months)


def _print_reports(*reports: BuildReport) -> None:
    for report in reports:
        layer = report.store.layer.name
        for snapshot_date, rows_written in report.rows_written.items():
            print(
                f"{layer} {snapshot_date}: read {report.rows_read[snapshot_date]} rows, wrote {rows_written}"
            )
        if not report.rows_written:
            print(f"{layer}: nothing to do")
        if report.undated_rows:
            print(
                f"{layer}: {report.undated_rows} source rows have no readable snapshot date"
            )
        if report.unreadable_arrivals:
            print(
                f"{layer}: {report.unreadable_arrivals} rows have an unreadable received_at"
            )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="loanmart", description=__doc__)
    parser.set_defaults(
        types=None, min_dpd=STANDARD_LABEL.min_dpd, at_mob=STANDARD_LABEL.at_mob
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "-v", "--verbose", action="store_true", help="log every step"
        )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    pipeline_options = (
        _add_source_options,
        _add_mart_option,
        _add_date_options,
        _add_label_options,
        _add_types_option,
    )
    add_command("run", _cmd_run, *pipeline_options)
    add_command("resume", _cmd_resume, *pipeline_options)
    refresh_parser = add_command("refresh", _cmd_refresh, *pipeline_options)
    refresh_parser.add_argument(
        "--by-content", action="store_true", help="also notice edited rows"
    )
    screen_parser = add_command("screen", _cmd_screen, _add_source_options)
    screen_parser.add_argument(
        "--to", required=True, help="new folder for the two tables"
    )
    load_files_parser = add_command(
        "load-files", _cmd_load_files, _add_mart_option, _add_date_options
    )
    load_files_parser.add_argument(
        "--folder", required=True, help="folder of delivered CSV files"
    )
    add_command(
        "bronze", _cmd_bronze, _add_source_options, _add_mart_option, _add_date_options
    )
    add_command(
        "silver", _cmd_silver, _add_mart_option, _add_date_options, _add_types_option
    )
    add_command(
        "gold", _cmd_gold, _add_mart_option, _add_date_options, _add_label_options
    )
    add_command("features", _cmd_features, _add_mart_option, _add_date_options)
    add_command("compact", _cmd_compact, _add_mart_option, _add_output_options)
    purge_parser = add_command(
        "purge", _cmd_purge, _add_mart_option, _add_output_options
    )
    purge_parser.add_argument(
        "--last-seen-before", type=_parse_cli_date, required=True, metavar="DAY"
    )
    add_command(
        "status", _cmd_status, _add_mart_option, _add_date_options, _add_output_options
    )
    add_command("reconcile", _cmd_reconcile, *pipeline_options)
    add_command(
        "bad-rate",
        _cmd_bad_rate,
        _add_mart_option,
        _add_curve_options,
        _add_output_options,
    )
    add_command("labels", _cmd_labels, _add_mart_option)
    export_parser = add_command("export", _cmd_export, _add_mart_option)
    export_parser.add_argument("--to", required=True, help="folder of the export")
    add_command("queries", _cmd_queries)
    query_parser = add_command(
        "query", _cmd_query, _add_data_option, _add_output_options
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see `queries`"
    )
    stream_parser = add_command("stream", _cmd_stream, _add_data_option)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--to", required=True, help="folder of the job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    return parser


def _add_source_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="ledger CSV: a file or a folder of parts"
    )
    parser.add_argument(
        "--single-line",
        dest="multiline",
        action="store_const",
        const=False,
        help="no value holds a line break; spares the scan that finds this out",
    )


def _add_types_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--types",
        help="types of undeclared columns, such as 'late_fee double, branch string';"
        " those of the others are found from their values",
    )


def _add_data_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder of the Parquet input tables"
    )


def _add_mart_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--mart", required=True, help="folder that holds the three layers"
    )


def _add_date_options(parser: ArgumentParser) -> None:
    date_group = parser.add_mutually_exclusive_group(required=True)
    date_group.add_argument(
        "--date", type=_parse_cli_date, nargs="+", help="single snapshot dates"
    )
    date_group.add_argument(
        "--months",
        type=_parse_cli_date,
        nargs=2,
        metavar=("START", "END"),
        help="the first of every month",
    )


def _add_threshold_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--min-dpd",
        type=int,
        default=BAD_DPD,
        help="days past due of a bad loan (%(default)s)",
    )


def _add_label_options(parser: ArgumentParser) -> None:
    _add_threshold_option(parser)
    parser.add_argument(
        "--at-mob",
        type=int,
        default=STANDARD_LABEL.at_mob,
        help="month on book in which a loan is labelled (%(default)s)",
    )


def _add_curve_options(parser: ArgumentParser) -> None:
    _add_threshold_option(parser)
    parser.add_argument(
        "--started-before",
        type=_parse_cli_date,
        default=COMPLETED_BEFORE,
        help="loans paid out before this day count as completed (%(default)s)",
    )
    parser.add_argument(
        "--before-final", action="store_true", help="stop before the final installment"
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=100, help="rows to print (%(default)s)"
    )
    parser.add_argument(
        "--out", help="write the whole result to this new Parquet folder instead"
    )


def _parse_cli_date(text: str) -> date:
    try:
        return as_date(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from None
