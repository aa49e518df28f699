"""Command-line interface. Run with ``python -m flatbed COMMAND`` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from flatbed import storage
from flatbed.loading.loader import REPLAY_ERRORS, Loader
from flatbed.loading.snapshot import write_snapshot
from flatbed.operators.grouping import aggregate
from flatbed.operators.routing import Route
from flatbed.plans import discover_jobs
from flatbed.session import RECOMMENDED_SETTINGS, collect_metadata
from flatbed.sinks.catalog import CatalogWarehouse
from flatbed.sinks.jdbc import JdbcWarehouse
from flatbed.sinks.journal import Journal
from flatbed.sources.archive import Archive
from flatbed.sources.landing import LandingFolder
from flatbed.sources.restore import restore_files
from flatbed.streaming.files import load_arrivals


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if any file failed to load or verify."""
    options = _build_parser().parse_args(arguments)
    return options.run(options) or 0


def build_loader(spark: SparkSession, config: Mapping) -> Loader:
    """A loader from a configuration like ``examples/feeds.json``."""
    location = config["warehouse"]
    if location.startswith("jdbc:"):
        warehouse = JdbcWarehouse(spark, location, config.get("jdbc_properties", {}))
    else:
        warehouse = CatalogWarehouse(spark, location)
    routes = [Route(**route_config) for route_config in config["routes"]]
    return Loader(routes, warehouse, Journal(spark, config["journal"]))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "flatbed", description="Load event feeds into flat tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, needs_config: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if needs_config:
            subparser.add_argument(
                "config", type=_read_json, help="folders and routes, as JSON"
            )
        return subparser

    load = add_command("load", _load, needs_config=True)
    load.add_argument(
        "name",
        nargs="?",
        help=f"a file's or subfolder's name, path or URI, or {REPLAY_ERRORS}; default: all files",
    )
    load.add_argument(
        "--force", action="store_true", help="also load files that loaded before"
    )

    watch = add_command("watch", _watch, needs_config=True)
    watch.add_argument(
        "--every", help="such as '5 minutes'; default: stop when caught up"
    )

    explain = add_command("explain", _explain, needs_config=True)
    explain.add_argument("name", help="a file's name, path or URI")

    add_command("verify", _verify, needs_config=True)

    snapshot = add_command("snapshot", _snapshot, needs_config=True)
    snapshot.add_argument("archive", help="a folder that doesn't hold an archive yet")

    restore = add_command("restore", _restore)
    restore.add_argument("archive")
    restore.add_argument("folder", help="a new landing folder")

    run = add_command("run", _run)
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see the command 'jobs'"
    )
    run.add_argument("archive")
    run.add_argument(
        "--output", help="a new folder for the result; default: show its first rows"
    )

    add_command("jobs", _list_jobs)
    return parser


def _load(options: argparse.Namespace) -> int:
    """Load landed files, or replay failed ones."""
    loader, landing = _open_loader_and_landing(options.config)
    if options.name is None:
        report = loader.load(landing.listing(), force=options.force)
    else:
        report = loader.run(landing, options.name, force=options.force)
    totals_df = aggregate(
        report.outcomes,
        ["coalesce(table_name, '-') AS table_name", "status"],
        "count(*) AS files",
        "coalesce(sum(row_count), 0) AS rows",
    )
    summary = sorted(collect_metadata(totals_df, "tables"))
    for table, status, file_count, row_count in summary:
        print(f"{table}\t{status}\t{file_count} files\t{row_count} rows")
    return int(any(row.status in ("failed", "missing") for row in summary))


def _watch(options: argparse.Namespace) -> None:
    """Load files as they land."""
    load_arrivals(
        *_open_loader_and_landing(options.config),
        f"{options.config['journal']}/watcher",
        options.every,
    )


def _explain(options: argparse.Namespace) -> None:
    """Show the errors logged by each load that rejected a file."""
    loader, landing = _open_loader_and_landing(options.config)
    details_df = loader.journal.details()
    errors_df = details_df.filter(details_df.file_name == landing.name_of(options.name))
    for error in errors_df.orderBy(
        "logged_at", "table_name", "line_no"
    ).toLocalIterator():
        print(f"{error.logged_at}\t{error.table_name}\t{error.reason}\t{error.message}")


def _verify(options: argparse.Namespace) -> int:
    """Check each file's row counts in the tables against the load log."""
    loader, _ = _open_loader_and_landing(options.config)
    mismatches_df = storage.stage(loader.verify(), "differences")
    if mismatch_count := mismatches_df.count():
        mismatches_df.show(truncate=False)
    print(f"{mismatch_count} files differ")
    return int(mismatch_count > 0)


def _snapshot(options: argparse.Namespace) -> None:
    """Store landed files, routes, table schemas, log and queue as an archive."""
    loader, landing = _open_loader_and_landing(options.config)
    write_snapshot(loader, landing.listing(), options.archive)


def _restore(options: argparse.Namespace) -> None:
    """Write an archive's files back to a landing folder."""
    archive = Archive(_get_spark_session(), options.archive)
    restore_files(archive.files(), archive.table("feed_lines"), options.folder)


def _run(options: argparse.Namespace) -> None:
    """Run a check, report or trial load on an archive."""
    result_df = discover_jobs()[options.job](_get_spark_session(), options.archive)
    if options.output is None:
        result_df.show(truncate=60)
    else:
        result_df.write.parquet(options.output)


def _list_jobs(_options: argparse.Namespace) -> None:
    """List the jobs available to the 'run' command."""
    for name, job in discover_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _open_loader_and_landing(config: Mapping) -> tuple[Loader, LandingFolder]:
    spark = _get_spark_session()
    landing = LandingFolder(spark, config["landing"], config.get("restored", False))
    return build_loader(spark, config), landing


def _get_spark_session() -> SparkSession:
    builder = SparkSession.builder.config("spark.ui.enabled", "false")
    return builder.config(map=RECOMMENDED_SETTINGS).getOrCreate()


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))
