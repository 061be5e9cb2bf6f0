"""The command line: `python -m jobledger <command>`.

The exit status is 0 on success, 1 when a check or a job fails, and 2 when a setting is missing.
"""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from jobledger import queries, schemas
from jobledger.functions.times import utc_now
from jobledger.jobs import (
    build,
    cycle,
    exports,
    flows,
    ingest,
    questions,
    rollback,
    snapshots,
)
from jobledger.jobs.checks import quarantine, run_checks
from jobledger.plans import checks, metrics, postings
from jobledger.scratch import get_shared_dir, temporary_results
from jobledger.session import start_session
from jobledger.settings import MissingSettingsError, require_settings
from jobledger.sources.dataset import read_parquet_files, stream_parquet_files
from jobledger.sources.service import DEFAULT_TERMS, SearchClient
from jobledger.storage import Table, Warehouse
from jobledger.streaming import monitors, pages
from jobledger.streaming import postings as live_postings

log = logging.getLogger(__name__)

Options = argparse.Namespace

_KEEP_EXPIRED_HELP = "reopen an expired posting only once it has been captured again"


def _alert_on_pay(
    warehouse: Warehouse, captures: DataFrame, every: str | None
) -> Table:
    return monitors.alert_on_pay(warehouse, captures, warehouse.history().read(), every)


CAPTURE_STREAMS = {
    "latest": live_postings.track_latest,
    "versions": live_postings.track_versions,
    "spells": live_postings.track_spells,
    "metrics": monitors.track_daily_metrics,
    "quality": monitors.track_load_quality,
    "alerts": _alert_on_pay,
}


def _warehouse(options: Options) -> Warehouse:
    require_settings(warehouse=options.warehouse)
    warehouse = Warehouse(start_session(), options.warehouse)
    get_shared_dir(warehouse.spark, fallback=f"{warehouse.root}/_scratch")
    return warehouse


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.out:
        rows.write.parquet(options.out)
    else:
        rows.show(options.show, truncate=60)


def _ingest(options: Options) -> None:
    """Load landed pages into the raw table, optionally fetching a new run first."""
    merge_keys = (
        ingest.MERGE_KEYS_BY_CAPTURE
        if options.every_capture
        else ingest.MERGE_KEYS_BY_POSTING
    )
    settings = ingest.IngestSettings(
        options.warehouse,
        options.pages,
        merge_keys,
        options.retries,
        options.retry_delay,
    )
    settings.require_complete()
    if options.fetch:
        credentials = {
            name: os.environ.get(f"JOBLEDGER_{name.upper()}")
            for name in ("app_id", "app_key")
        }
        client = SearchClient(
            options.url, credentials, options.country, connections=options.connections
        )
        terms = options.term or DEFAULT_TERMS
        audits = flows.fetch_and_ingest(
            _warehouse(options).spark, settings, client, terms
        )
    else:
        audits = ingest.run_ingest(_warehouse(options).spark, settings)
    for audit in audits:
        print(audit)


def _attach(options: Options) -> None:
    """Add existing Parquet files to the raw table, the buffer or the history, without copying."""
    table = getattr(_warehouse(options), options.table)().attach(options.path)
    print(f"{options.table} has {table.count()} rows")


def _snapshot(options: Options) -> None:
    """Update the version history from the raw table."""
    warehouse = _warehouse(options)
    if options.catch_up:
        history = snapshots.sync_from_raw_table(warehouse, options.keep_expired)
    else:
        latest_df = postings.deduplicate(warehouse.raw().read())
        history = snapshots.take_snapshot(
            warehouse, latest_df, options.at, options.keep_expired
        )
    print(f"the history has {history.count()} versions")


def _expire(options: Options) -> None:
    """Close the open versions of postings that are no longer found."""
    warehouse = _warehouse(options)
    grace_period = timedelta(days=options.days)
    history = snapshots.expire_unseen(
        warehouse, warehouse.raw().read(), options.at, grace_period
    )
    print(f"closed {history.filter('expired').count()} versions")


def _repair(options: Options) -> None:
    """Remove overlaps and empty intervals from the history, and show the repairs."""
    _write_or_show(snapshots.repair_chains(_warehouse(options)), options)


def _rollback(options: Options) -> None:
    """Roll back one load from the raw table and the history, and show what changed."""
    versions_df = rollback.rollback_load(_warehouse(options), options.load)
    _write_or_show(versions_df.filter("action != 'kept'"), options)


def _report_build_result(result: build.BuildResult) -> bool:
    for name, row_count in result.built.items():
        print(f"{name}: {row_count} rows")
    if result.failed:
        print(
            f"{result.failures} check failures; see quality.check_report and quality.failed_rows"
        )
    return result.failed


def _build(options: Options) -> bool:
    """Take a snapshot and publish every layer, provided the data checks pass."""
    warehouse = _warehouse(options)
    settings = {"strict": options.strict, "keep_expired": options.keep_expired}
    if options.no_checks:
        return _report_build_result(build.build(warehouse, options.at, **settings))
    valid_table = quarantine(warehouse)[1] if options.quarantine else None
    return _report_build_result(
        build.checked_build(warehouse, options.at, valid_table, **settings)
    )


def _cycle(options: Options) -> bool:
    """Process each buffered load end to end: raw table, history, data checks and marts."""
    loads = cycle.run_cycle(_warehouse(options), keep_expired=options.keep_expired)
    for loaded_at, failures in loads:
        print(f"load {loaded_at}: {failures} check failures")
    return bool(loads) and loads[-1][1] > 0


def _partition_history(options: Options) -> None:
    """Partition the history by the month in which each version ends."""
    history = snapshots.partition_history(_warehouse(options))
    for part in history.head.parts:
        print(f"{part.label}: {part.rows} versions")


def _refresh(options: Options) -> bool:
    """Publish the models without updating the history."""
    return _report_build_result(build.refresh_models(_warehouse(options)))


def _check(options: Options) -> bool:
    """Run the data checks and store their failing rows."""
    warehouse = _warehouse(options)
    report_df = run_checks(warehouse, warehouse.raw().read())
    report_df.orderBy("relation", "column_name").show(truncate=False)
    return not report_df.filter("NOT passed").isEmpty()


def _freshness(options: Options) -> bool:
    """Report the age of the newest load."""
    sources = {checks.RAW: _warehouse(options).raw().read()}
    freshness = checks.check_freshness(
        sources, options.at, options.warn_after, options.error_after
    ).first()
    print(freshness)
    return freshness.status == "error"


def _metrics(options: Options) -> None:
    """Query metrics on the published fact table. Without --metric, list the available metrics."""
    if not options.metric:
        for name, metric in metrics.METRICS.items():
            print(f"{name}: {metric.label}")
        print(f"group by: {', '.join(metrics.GROUPINGS)}")
        return
    facts_df = _warehouse(options).read(build.FACTS)
    result_df = metrics.query_metrics(
        facts_df, options.metric, options.group_by, options.where
    )
    _write_or_show(
        result_df.orderBy(*options.group_by) if options.group_by else result_df, options
    )


def _as_of(options: Options) -> None:
    """Show the postings as of a point in time, or run a batch of point-in-time lookups."""
    warehouse = _warehouse(options)
    if options.lookups:
        lookups_df = read_parquet_files(
            warehouse.spark, options.lookups, schemas.LOOKUP_SCHEMA
        )
        _write_or_show(questions.answer_lookups(warehouse, lookups_df), options)
    elif options.since:
        _write_or_show(
            questions.changes_between(warehouse, options.since, options.at), options
        )
    else:
        _write_or_show(questions.postings_as_of(warehouse, options.at), options)


def _chart(options: Options) -> None:
    """Export the postings-by-category chart's data as CSV."""
    exports.export_chart(_warehouse(options), options.folder)


def _compact(options: Options) -> None:
    """Export the raw table, partitioned by load day, with exact duplicates removed."""
    report_df = exports.compact_captures(
        _warehouse(options).raw().read(), options.folder
    )
    _write_or_show(report_df.orderBy("load_day"), options)


def _stream(options: Options) -> None:
    """Run a streaming job that updates a table as Parquet files land."""
    warehouse = _warehouse(options)
    spark = warehouse.spark
    source = options.source
    trigger_interval = options.every
    if options.job == "pages":
        pages_df = stream_parquet_files(
            spark, source, schemas.PAGE_SCHEMA, options.files_per_batch
        )
        table = pages.ingest_pages(warehouse, pages_df, trigger_interval)
    else:
        captures = stream_parquet_files(
            spark, source, schemas.CAPTURE_SCHEMA, options.files_per_batch
        )
        table = CAPTURE_STREAMS[options.job](warehouse, captures, trigger_interval)
    print(f"{table.folder} has {table.count()} rows")


def _sql(options: Options) -> None:
    """Run Spark SQL over the warehouse's tables, such as marts.dim_companies."""
    warehouse = _warehouse(options)
    for name in warehouse.names():
        warehouse.register(name)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _catalog(options: Options) -> None:
    """Register every table under its layer in the Spark catalog and show the data dictionary."""
    warehouse = _warehouse(options)
    if names := warehouse.names():
        _write_or_show(warehouse.dictionary(names), options)


def _tables(options: Options) -> None:
    """List the warehouse's tables, or the folders that they no longer use."""
    warehouse = _warehouse(options)
    if options.superseded:
        lines = warehouse.superseded_folders()
    else:
        lines = [
            f"{name}: {warehouse.table(name).count()} rows"
            for name in warehouse.names()
        ]
    for line in lines:
        print(line)


def _query(options: Options) -> None:
    """Run a named query on a folder of input tables. Without a name, list the available queries."""
    if options.name is None:
        for name, query in queries.get_query_registry().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    require_settings(data=options.data)
    _write_or_show(
        queries.get_query_registry()[options.name](start_session(), options.data),
        options,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jobledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, timestamp: bool = False, rows: bool = False
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse", default=os.environ.get("JOBLEDGER_WAREHOUSE")
        )
        if timestamp:
            subparser.add_argument(
                "--at",
                type=datetime.fromisoformat,
                default=utc_now(),
                help="UTC; default now",
            )
        if rows:
            subparser.add_argument(
                "--out", help="write the rows to this new Parquet folder"
            )
            subparser.add_argument(
                "--show", type=int, default=50, help="rows to print without --out"
            )
        return subparser.add_argument

    add_argument = add_command("ingest", _ingest)
    add_argument(
        "--pages",
        default=os.environ.get("JOBLEDGER_PAGES"),
        help="folder of landed pages",
    )
    add_argument(
        "--every-capture",
        action="store_true",
        help="keep each run's capture of known postings",
    )
    add_argument("--retries", type=int, default=ingest.IngestSettings.retries)
    add_argument(
        "--retry-delay",
        type=float,
        default=ingest.IngestSettings.retry_delay_seconds,
        help="seconds",
    )
    add_argument(
        "--fetch",
        action="store_true",
        help="needs JOBLEDGER_APP_ID and JOBLEDGER_APP_KEY",
    )
    add_argument(
        "--url",
        default=os.environ.get("JOBLEDGER_URL"),
        help="may hold {country} and {page}",
    )
    add_argument("--term", action="append", help="a search term; can be repeated")
    add_argument("--country", default=SearchClient.country)
    add_argument("--connections", type=int, default=SearchClient.connections)

    add_argument = add_command("attach", _attach)
    add_argument("table", choices=["raw", "buffer", "history"])
    add_argument("path")

    add_argument = add_command("snapshot", _snapshot, timestamp=True)
    add_argument(
        "--catch-up",
        action="store_true",
        help="apply every missed load at its own time",
    )
    add_argument("--keep-expired", action="store_true", help=_KEEP_EXPIRED_HELP)

    add_argument = add_command("expire", _expire, timestamp=True)
    add_argument(
        "--days", type=float, default=30, help="how long a posting may go unseen"
    )

    add_command("repair", _repair, rows=True)
    add_command("withdraw", _rollback, rows=True)("load", type=datetime.fromisoformat)

    add_argument = add_command("build", _build, timestamp=True)
    add_argument("--no-checks", action="store_true")
    add_argument(
        "--quarantine",
        action="store_true",
        help="set faulty captures aside and build the rest",
    )
    add_argument(
        "--strict", action="store_true", help="fail on an unreadable creation time"
    )
    add_argument("--keep-expired", action="store_true", help=_KEEP_EXPIRED_HELP)

    add_command("cycle", _cycle)(
        "--keep-expired", action="store_true", help=_KEEP_EXPIRED_HELP
    )
    add_command("arrange", _partition_history)
    add_command("refresh", _refresh)
    add_command("check", _check)

    add_argument = add_command("freshness", _freshness, timestamp=True)
    add_argument("--warn-after", type=float, default=48, help="hours")
    add_argument("--error-after", type=float, default=168, help="hours")

    add_argument = add_command("metrics", _metrics, rows=True)
    add_argument("--metric", nargs="+", choices=list(metrics.METRICS))
    add_argument("--group-by", nargs="+", default=[])
    add_argument("--where", help="a SQL condition on the facts")

    add_argument = add_command("as-of", _as_of, timestamp=True, rows=True)
    add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="show only what changed from then on",
    )
    add_argument("--lookups", help="Parquet files of lookup_id, posting_id and as_of")

    add_command("chart", _chart)("folder")
    add_command("compact", _compact, rows=True)("folder")

    add_argument = add_command("stream", _stream)
    add_argument("job", choices=["pages", *CAPTURE_STREAMS])
    add_argument("source", help="folder in which the files land")
    add_argument("--every", help="keep running at this interval, such as '1 minute'")
    add_argument("--files-per-batch", type=int)

    add_command("sql", _sql, rows=True)("statement")
    add_command("catalog", _catalog, rows=True)
    add_command("tables", _tables)("--superseded", action="store_true")

    add_argument = add_command("query", _query, rows=True)
    add_argument(
        "name", nargs="?", choices=list(queries.get_query_registry()), metavar="name"
    )
    add_argument("--data", help="folder of input tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Handlers return True if their checks failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("jobledger").setLevel(logging.INFO)
    try:
        with temporary_results():
            return 1 if options.run(options) else 0
    except MissingSettingsError as error:
        log.error("%s", error)
        return 2
