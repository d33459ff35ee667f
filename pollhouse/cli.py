"""Command-line interface, invoked by a scheduler. Each command exits with 0 only on success."""

from __future__ import annotations

import inspect
import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pollhouse.catalog import get_named_queries
from pollhouse.jobs.backfills import catch_up
from pollhouse.jobs.compaction import TARGET_FILE_BYTES, compact
from pollhouse.jobs.current import CURRENT_CPU, CURRENT_TRAFFIC, merge_incidents
from pollhouse.jobs.cycle import FAILED, JOBS, run_cycle
from pollhouse.jobs.database import (
    Targets,
    apply_changes,
    deliver_history,
    deliver_run,
    sync_tickets,
)
from pollhouse.jobs.extracts import reconcile_lines
from pollhouse.jobs.feeds import FEEDS
from pollhouse.jobs.maintenance import KeyedTable, purge
from pollhouse.jobs.publishing import FORMATS, publish_audit_copy, publish_table
from pollhouse.jobs.repairs import repair_runs
from pollhouse.jobs.snapshots import count_extract_rows_by_feed
from pollhouse.jobs.status import import_status_log
from pollhouse.jobs.summaries import refresh_cpu_hourly
from pollhouse.jobs.ticket_states import upsert_versions
from pollhouse.jobs.tickets import LOADED_AT, TICKET_JOB, rebuild_tickets, ticket_table
from pollhouse.operators.mutations import delete_by_ids
from pollhouse.operators.projection import union_by_name
from pollhouse.operators.schedule import Schedule
from pollhouse.schemas import LOAD_TIME_COLUMN
from pollhouse.session import build_session
from pollhouse.settings import AHEAD, DEFAULTS, LATENESS, Settings
from pollhouse.sources.changes import ChangeLog
from pollhouse.sources.delimited import read_lines
from pollhouse.sources.inputs import Inputs, ParquetInputs, read_as_input
from pollhouse.sources.jdbc import (
    CHANGE,
    UPDATED,
    Database,
    DatabaseInput,
    DatabaseInputs,
    deletions,
)
from pollhouse.sources.layout import run_label
from pollhouse.sources.tables import VersionedTable
from pollhouse.sources.warehouse import Warehouse
from pollhouse.streaming import (
    board,
    interfaces,
    pairs,
    silence,
    snapshots,
    status,
    tickets,
)
from pollhouse.streaming.context import StreamContext, monitor_query, send_heartbeat
from pollhouse.streaming.current import follow_current
from pollhouse.streaming.replay import StreamJob

_CURRENT_TABLES = {table.name: table for table in (CURRENT_CPU, CURRENT_TRAFFIC)}


def _parse_utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _spark(options: Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _build_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_spark(options), options.warehouse)


def _build_settings(options: Namespace) -> Settings:
    return Settings(
        run_time=options.run_time,
        tenant=options.tenant,
        organizations=tuple(options.organization or [options.tenant]),
        poll_lookback=options.poll_lookback,
        ticket_lookback=options.ticket_lookback,
        band=options.band,
        retention=options.retention,
        require_cpu=not options.keep_without_cpu,
        legacy_mapping=options.legacy_mapping,
    )


def _build_inputs(options: Namespace) -> Inputs:
    if not options.inputs.endswith(".toml"):
        return ParquetInputs(_spark(options), options.inputs)
    sources = {
        name: DatabaseInput(Database.from_environment(entry.pop("database")), **entry)
        for name, entry in tomllib.loads(
            Path(options.inputs).read_text(encoding="utf-8")
        ).items()
    }
    return DatabaseInputs(_spark(options), sources)


def _get_destination_kwargs(options: Namespace) -> dict:
    """Return the destination database and target tables as kwargs for the delivery functions."""
    return {
        "database": Database.from_environment(options.deliver_to),
        "targets": Targets(options.schema, options.short_schema, tuple(options.rename)),
    }


def _build_history_delivery(
    options: Namespace, feed: str, warehouse: Warehouse
) -> Callable | None:
    if not options.deliver_to:
        return None
    if feed not in FEEDS:
        raise SystemExit(f"only {', '.join(FEEDS)} can be delivered")
    kwargs = {
        "feed": FEEDS[feed],
        "warehouse": warehouse,
        **_get_destination_kwargs(options),
    }
    return partial(deliver_history, retention=options.retention, **kwargs)


def _build_stream_jobs(
    start: datetime, deliver: Callable | None = None
) -> dict[str, StreamJob]:
    load = partial(snapshots.load_snapshots, after_load=deliver)
    snapshot_jobs = {
        name: partial(load, feed=feed, ticks=Schedule(start, datetime.max, feed.period))
        for name, feed in FEEDS.items()
    }
    current_jobs = {
        name: partial(follow_current, current=table)
        for name, table in _CURRENT_TABLES.items()
    }
    return {
        **snapshot_jobs,
        **current_jobs,
        "tickets": tickets.ingest_tickets,
        "status": status.log_changes,
        "silence": partial(silence.watch_for_silence, start=start),
        "pairs": pairs.pair_feeds,
        "board": board.feed_tenant_board,
        "windows": interfaces.keep_latest_per_window,
        "interfaces": interfaces.track_interfaces,
        "bursts": interfaces.group_error_bursts,
    }


def _load(options: Namespace) -> int:
    """Run the load jobs for one run time. Rerunning the command retries failed jobs."""
    warehouse = _build_warehouse(options)
    settings = _build_settings(options)
    steps = []
    if options.import_status_log:
        import_status_log(_build_inputs(options), warehouse)
    if options.publish:
        steps.append(partial(publish_audit_copy, warehouse=warehouse))
    if options.deliver_to:
        destination = _get_destination_kwargs(options)
        steps.append(
            partial(deliver_run, warehouse=warehouse, settings=settings, **destination)
        )

    def deliver(job: str) -> None:
        for step in steps:
            step(job)

    runs_df = run_cycle(
        _build_inputs(options), warehouse, settings, options.job or JOBS, deliver
    )
    runs_df.orderBy("job").show()
    return 0 if runs_df.where(runs_df.state == FAILED).isEmpty() else 1


def _dry_run(options: Namespace) -> None:
    """Count the rows the poll jobs would extract, without loading them."""
    count_extract_rows_by_feed(_build_inputs(options), _build_settings(options)).show()


def _backfill(options: Namespace) -> None:
    """Backfill a feed's missed runs, from --first through the run time, in both history tables."""
    feed = FEEDS[options.feed]
    warehouse = _build_warehouse(options)
    schedule = Schedule(options.first, options.run_time, options.period or feed.period)
    catch_up(
        {feed.name: [schedule]},
        _build_inputs(options),
        warehouse,
        _build_settings(options),
    )
    if deliver := _build_history_delivery(options, feed.name, warehouse):
        deliver(map(run_label, schedule.times()))


def _repair(options: Namespace) -> None:
    """Repair a feed's runs affected by late-arriving samples, which must also be in --inputs."""
    feed = FEEDS[options.feed]
    warehouse = _build_warehouse(options)
    late_inputs = {
        name: read_as_input(warehouse.spark, path, name) for name, path in options.late
    }
    result = repair_runs(
        feed, late_inputs, _build_inputs(options), warehouse, _build_settings(options)
    )
    if deliver := _build_history_delivery(options, feed.name, warehouse):
        deliver(result.reached)


def _rebuild_tickets(options: Namespace) -> None:
    """Overwrite the ticket table with the current version of every incident."""
    warehouse = _build_warehouse(options)
    rebuild_tickets(
        _build_inputs(options)["help_desk"], warehouse, _build_settings(options)
    )
    if options.deliver_to:
        sync_tickets(
            ticket_table(warehouse).read(),
            warehouse,
            **_get_destination_kwargs(options),
        )


def _edit(options: Namespace) -> None:
    """Update and delete rows of a database table by key, in one transaction."""
    read_parquet = _spark(options).read.parquet
    key = options.key
    changes = []
    if options.delete:
        changes.append(deletions(read_parquet(options.delete), key))
    if options.update:
        updates_df = read_parquet(options.update).withColumn(CHANGE, F.lit(UPDATED))
        changes.append(
            delete_by_ids(updates_df, changes[0], key) if changes else updates_df
        )
    if not changes:
        raise SystemExit("give --update, --delete or both")
    database = Database.from_environment(options.database)
    apply_changes(
        union_by_name(*changes), options.table, key, _build_warehouse(options), database
    )


def _compact(options: Namespace) -> None:
    """Compact the files of each completed day in a long-term history table or the ticket table."""
    warehouse = _build_warehouse(options)
    target_bytes = options.file_bytes
    if options.job == TICKET_JOB:
        compact(ticket_table(warehouse), options.run_time, target_bytes, LOADED_AT)
    else:
        compact(FEEDS[options.job].long(warehouse), options.run_time, target_bytes)


def _refresh(options: Namespace) -> int:
    """Refresh a current-state table, the ticket states or the hourly CPU summary."""
    inputs = _build_inputs(options)
    warehouse = _build_warehouse(options)
    if options.table == "cpu_hourly":
        return 0 if refresh_cpu_hourly(inputs["cpu_samples"], warehouse) else 1
    if options.table == "current_incidents":
        merge_incidents(inputs["help_desk"], warehouse)
    elif options.table == "ticket_states":
        upsert_versions(inputs["help_desk"], warehouse)
    else:
        table = _CURRENT_TABLES[options.table]
        table.refresh(inputs, warehouse, _build_settings(options), options.lateness)
    return 0


def _fold(options: Namespace) -> None:
    """Merge a keyed table's pending change log into its base data files."""
    table = VersionedTable.as_stored(_build_warehouse(options).root / options.table)
    if table is None:
        raise SystemExit(f"{options.table} does not exist, or is never changed by key")
    if key := ChangeLog(table).key:
        KeyedTable(table, key).fold()


def _purge(options: Namespace) -> None:
    """Delete rows older than a cutoff from a table partitioned by run or by day."""
    table = VersionedTable.as_stored(_build_warehouse(options).root / options.table)
    if table is None:
        raise SystemExit(f"{options.table} does not exist, or keeps its rows for good")
    purge(table, options.column, options.before)


def _publish(options: Namespace) -> None:
    """Export a table to a stable path for external tools, and print that path."""
    warehouse = _build_warehouse(options)
    if options.table not in warehouse.root.names():
        raise SystemExit(f"{options.table} does not exist")
    export = publish_table(
        warehouse, options.table, FORMATS[options.format], options.descending
    )
    print(export.location)


def _reconcile(options: Namespace) -> None:
    """Reconcile pipe-delimited exports against the account master and print the output CSV path."""
    lines_df = read_lines(_spark(options), options.files)
    accounts_df = _build_inputs(options)["account_master"]
    result, _ = reconcile_lines(lines_df, accounts_df, _build_warehouse(options))
    print(*result.folders())


def _stream(options: Namespace) -> None:
    """Run a streaming job. Schedules and monitors start at --run-time, so reuse it on restart."""
    context = StreamContext(
        _build_warehouse(options),
        dict(options.inbox),
        partial(_build_inputs, options),
        _build_settings(options),
        options.lateness,
        options.every,
        options.ahead,
        options.batch_bytes,
        options.state_partitions,
    )
    deliver = _build_history_delivery(options, options.name, context.warehouse)
    if options.name == "pairs":
        pairs.keep_pairing(context)
    else:
        monitor_query(
            _build_stream_jobs(options.run_time, deliver)[options.name](context),
            options.name,
        )


def _heartbeat(options: Namespace) -> None:
    """Send a heartbeat to a sample inbox to advance its streaming jobs to the run time."""
    send_heartbeat(_spark(options), options.folder, options.run_time)


def _query(options: Namespace) -> None:
    """Run a named query on an input directory; show the first rows or write all rows as Parquet."""
    query = get_named_queries()[options.name]
    optional_args = {"settings": _build_settings(options), "root": options.warehouse}
    kwargs = {
        name: optional_args[name]
        for name in optional_args.keys() & inspect.signature(query).parameters
    }
    result_df = query(_spark(options), options.inputs, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list(_: Namespace) -> None:
    """List the named queries."""
    summaries = {
        name: query.__doc__.splitlines()[0]
        for name, query in get_named_queries().items()
    }
    print(
        "\n".join(f"{name:28} {summary}" for name, summary in sorted(summaries.items()))
    )


def _retired(options: Namespace) -> None:
    """Print the paths no longer referenced by any table. Run only while no job is writing."""
    for path in _build_warehouse(options).retired():
        print(path)


def _build_parent_parsers() -> tuple[ArgumentParser, ...]:
    session, timing, inputs, storage, delivery = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    session.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    session.add_argument(
        "--conf", type=_parse_key_value, action="append", default=[], metavar="K=V"
    )

    current_minute = datetime.now(UTC).replace(tzinfo=None, second=0, microsecond=0)
    timing.add_argument(
        "--run-time", type=_parse_utc_time, default=current_minute, help="default: now"
    )

    add = inputs.add_argument
    add(
        "--inputs",
        required=True,
        help="a folder of Parquet tables, or a .toml file of queries",
    )
    add("--tenant", required=True, help="the customer whose nodes are loaded")
    add(
        "--organization",
        action="append",
        help="each of its help-desk names; default: the tenant",
    )
    for setting in ("poll_lookback", "ticket_lookback", "band", "retention"):
        flag = f"--{setting.replace('_', '-')}"
        add(
            flag,
            type=_parse_seconds,
            default=getattr(DEFAULTS, setting),
            metavar="SECONDS",
        )
    add(
        "--keep-without-cpu",
        action="store_true",
        help="load responses that lack a CPU sample",
    )
    add(
        "--legacy-mapping",
        action="store_true",
        help="repeat the old loaders' column mistakes",
    )

    storage.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )

    add = delivery.add_argument
    add(
        "--deliver-to", metavar="DATABASE", help="also copy the result to this database"
    )
    add("--schema", help="where its tables lie; default: the login's own")
    add(
        "--short-schema", help="where its short histories lie; default: with the others"
    )
    add(
        "--rename",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="TABLE=NAME",
    )
    return session, timing, inputs, storage, delivery


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = ArgumentParser(
        prog="pollhouse", description="Network-operations warehouse jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    session, timing, inputs, storage, delivery = _build_parent_parsers()

    def add_command(name: str, handler: Callable, *parents: ArgumentParser) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add = add_command("load", _load, session, timing, inputs, storage, delivery)
    add("--job", action="append", choices=JOBS, help="may be repeated; default: all")
    add(
        "--import-status-log",
        action="store_true",
        help="continue the inputs' status log",
    )
    add(
        "--publish",
        action="store_true",
        help="also put each job's last batch at a fixed path",
    )

    add_command("dry-run", _dry_run, session, timing, inputs)

    add = add_command("backfill", _backfill, session, timing, inputs, storage, delivery)
    add("feed", choices=FEEDS)
    add("--first", type=_parse_utc_time, required=True)
    add(
        "--period",
        type=_parse_seconds,
        metavar="SECONDS",
        help="default: the feed's own",
    )

    add = add_command("repair", _repair, session, timing, inputs, storage, delivery)
    add("feed", choices=FEEDS)
    add(
        "--late",
        type=_parse_key_value,
        action="append",
        required=True,
        metavar="INPUT=PARQUET",
    )

    add_command(
        "rebuild-tickets", _rebuild_tickets, session, timing, inputs, storage, delivery
    )

    add = add_command("edit", _edit, session, storage)
    add("database")
    add("table", metavar="[SCHEMA.]TABLE")
    add("--key", required=True, help="such as numreportesoc, nodo_id or interface_id")
    add(
        "--update",
        metavar="PARQUET",
        help="one row per key, with the columns to overwrite",
    )
    add("--delete", metavar="PARQUET", help="the keys to delete")

    add = add_command("compact", _compact, session, timing, storage)
    add("job", choices=JOBS)
    add("--file-bytes", type=int, default=TARGET_FILE_BYTES)

    add = add_command("refresh", _refresh, session, timing, inputs, storage)
    add(
        "table",
        choices=[*_CURRENT_TABLES, "current_incidents", "ticket_states", "cpu_hourly"],
    )
    add("--lateness", type=_parse_seconds, default=LATENESS, metavar="SECONDS")

    add_command("fold", _fold, session, storage)("table")

    add = add_command("purge", _purge, session, storage)
    add("table")
    add(
        "--column",
        default=LOAD_TIME_COLUMN,
        help="the time that the table is stored by",
    )
    add("--before", type=_parse_utc_time, required=True)

    add = add_command("publish", _publish, session, storage)
    add("table")
    add("--format", choices=FORMATS, default="csv")
    add(
        "--descending",
        action="append",
        default=[],
        metavar="COLUMN",
        help="sort the rows by it",
    )

    add = add_command("reconcile", _reconcile, session, timing, inputs, storage)
    add("files", help="a file or a folder")

    add = add_command("stream", _stream, session, timing, inputs, storage, delivery)
    add("name", choices=_build_stream_jobs(DEFAULTS.run_time))
    add(
        "--inbox",
        type=_parse_key_value,
        action="append",
        required=True,
        metavar="INPUT=FOLDER",
    )
    add("--lateness", type=_parse_seconds, default=LATENESS, metavar="SECONDS")
    add(
        "--every",
        type=_parse_seconds,
        metavar="SECONDS",
        help="default: take what is there and stop",
    )
    add(
        "--ahead",
        type=_parse_seconds,
        default=AHEAD,
        metavar="SECONDS",
        help="of its file's arrival",
    )
    add("--batch-bytes", type=int, help="the most input of one micro-batch")
    add(
        "--state-partitions",
        type=int,
        help="fixed at the first start; default: as for shuffles",
    )

    add_command("heartbeat", _heartbeat, session, timing)("folder")

    add = add_command("query", _query, session, timing, inputs)
    add("name", choices=get_named_queries(), metavar="NAME")
    add(
        "--warehouse",
        help="where a job stores its tables; default: a new working folder",
    )
    add("--output", help="a folder that does not exist yet")

    add_command("list", _list)
    add_command("retired", _retired, session, storage)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pollhouse").setLevel(logging.INFO)
    return options.run(options) or 0
