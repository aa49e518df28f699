"""Trial loads that run the production loader on an archive, writing to an isolated warehouse.

The warehouse starts with empty copies of the archive's tables. Each job returns results to review
before loading the same files into production: outcomes, rows, new columns or audit events.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from flatbed import storage
from flatbed.functions.sql_text import literal
from flatbed.loading.custom import fail_where
from flatbed.loading.loader import REPLAY_ERRORS, Loader, LoadReport
from flatbed.operators.grouping import aggregate
from flatbed.operators.reshape import find_field
from flatbed.operators.routing import FILE_TABLE_KEYS, Route
from flatbed.operators.transforms import ANALYTICS, READER
from flatbed.operators.validation import INTERNAL_COLUMNS, SOURCE_FILE
from flatbed.session import create_local_dataframe, run_concurrently
from flatbed.sinks.base import Warehouse
from flatbed.sinks.catalog import CatalogWarehouse
from flatbed.sinks.jdbc import JdbcWarehouse
from flatbed.sinks.journal import IS_ERROR, IS_LOAD, Journal
from flatbed.sources.archive import Archive
from flatbed.sources.landing import LandingFolder
from flatbed.sources.restore import restore_files
from flatbed.sources.uploads import UploadSource

BACKFILL_FILE = "feeds/raw/api/ga/backfill/ga-backfill-2024-11-10.json"
AUDITED_RUN_TIME = datetime(2024, 11, 11, 6, 30, 45, tzinfo=timezone.utc)
COLLECTION_TABLES = ("ad_requests", "ads", "video_page_impressions")
#: Maximum plausible active time for a reading event.
MAX_ACTIVE_SECONDS = 530
#: A second route to the site events table, and three feeds that share the ``mart.ga`` table.
SHARED_TABLE_ROUTES = (
    Route("ga", "newsroom/feeds/raw/inbox", transforms=[ANALYTICS]),
    Route("ga", "api/ga", transforms=[ANALYTICS], schema_name="mart"),
    Route("ga", "kinesis/onesignal", transforms=[ANALYTICS], schema_name="mart"),
    Route("ga", "api/an", transforms=[READER], schema_name="mart"),
)

# Columns that downstream consumers rely on. The tables also store any other fields received.
_SITE_COLUMNS = """
    event_id bigint, user_id bigint, timestamp timestamp_ntz, keen__id string,
    visitor__device_id string, visitor__geo__country string, visitor__geo__zone string,
    visitor__lang string, visitor__locale string, page__url string, page__referrer string,
    page__legacy_id bigint, page__scroll_depth double, action__type string, action__value double,
    tags string, active_ab_tests__headline string, active_ab_tests__paywall string,
    consent__granted boolean, consent__purposes string, campaign__source string,
    context__app__build__flags__beta boolean, plugin_count bigint"""
_READER_COLUMNS = """
    envelope_id bigint, user_id bigint, sent_at string, deviceid string, platform string,
    appversion string, widthpx bigint, eventid bigint, articleid string, openedat string,
    activeseconds bigint, issubscriber boolean, authors string, sections string,
    article_id string, video_id string, timestamp timestamp_ntz, channel string"""
_DATED_READER_COLUMNS = """
    envelope_id bigint, user_id bigint, sent_at string, deviceid string, appversion string,
    widthpx bigint, eventid bigint, activeseconds bigint, issubscriber boolean, authors string,
    sections string, scrollmarks string, article_id string, video_id string,
    timestamp timestamp_ntz, event_date date, channel string"""
_EMAIL_COLUMNS = """
    event_id bigint, user_id bigint, message_id string, email string, campaign string,
    event string, timestamp timestamp_ntz, url string, list_ids string, category string,
    delivery__reason string, delivery__attempt double, delivery__tls boolean,
    delivery__pool string, machine_open boolean, useragent string"""
_EXTERNAL_EMAIL_COLUMNS = """
    event_id bigint, user_id bigint, email string, event string, timestamp timestamp_ntz,
    category string, delivery__reason string, delivery__tls boolean, delivery__pool string,
    machine_open boolean"""
_PUSH_COLUMNS = """
    event_id bigint, user_id bigint, timestamp timestamp_ntz, visitor__geo__country string,
    action__type string, action__value double, tags string, push__id bigint, push__title string,
    push__buttons string"""
_COLLECTION_COLUMNS = """
    event_id bigint, user_id bigint, timestamp timestamp_ntz, ad__request_id string,
    ad__slot string, ad__sizes string, ad__bids string, ad__floor double, ad__price bigint,
    ad__viewable boolean, ad__deal string, trace_no string, video__id string,
    video__autoplay boolean, video__player string, video__quartiles string"""
_SUBSCRIBER_COLUMNS = ", ".join(f"_c{index} string" for index in range(7))


def load_one_file(
    spark: SparkSession, data_dir: str, file_name: str = BACKFILL_FILE
) -> DataFrame:
    """Restore one archived file to a landing folder, load it and return the run's audit events."""
    archive = Archive(spark, data_dir)
    folder = restore_files(
        create_local_dataframe(spark, [(file_name,)], "file_name string"),
        archive.table("feed_lines").filter(F.col("file_name") == file_name),
        storage.create_scratch_folder(spark, "landing"),
    )
    loader = create_trial_loader(
        archive,
        [route.table_name for route in archive.routes if route.dir in file_name],
    )
    loader.run(folder, file_name).checked()
    return loader.journal.events().select(
        "table_name", "msg_type", "column_name", "row_count"
    )


def load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and load the whole landing folder, and return the status per file and route."""
    archive = Archive(spark, data_dir)
    return _get_statuses(
        create_trial_loader(archive).load(restore_landing_folder(archive).listing())
    )


def load_analytics_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nested site events into their flat table and read it back."""
    return _load_table(spark, data_dir, "ga", _SITE_COLUMNS)


def load_reader_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reading app's envelopes as one row per event and read them back."""
    return _load_table(spark, data_dir, "an", _READER_COLUMNS)


def load_email_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the email delivery and engagement events and read them back."""
    return _load_table(spark, data_dir, "sendgrid", _EMAIL_COLUMNS)


def load_push_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load push notification events, creating their table on the first load, and read it back."""
    return _load_table(spark, data_dir, "onesignal", _PUSH_COLUMNS)


def load_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the headerless subscriber exports into positional string columns and read them back."""
    return _load_table(spark, data_dir, "subscribers", _SUBSCRIBER_COLUMNS)


def load_email_feed_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the email events into a SQL database over JDBC and read them back."""
    warehouse = JdbcWarehouse.scratch(spark)
    return _load_table(spark, data_dir, "sendgrid", _EXTERNAL_EMAIL_COLUMNS, warehouse)


def load_collection_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ad requests, ad impressions and video pages in one run and union the three tables."""
    archive = Archive(spark, data_dir)
    loader = create_trial_loader(archive, COLLECTION_TABLES)
    loader.load(archive).checked()
    table_dfs = [
        _read_back(loader, name, _COLLECTION_COLUMNS).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in COLLECTION_TABLES
    ]
    return reduce(DataFrame.union, table_dfs)


def load_custom_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reading events through two built-in transforms and :func:`date_reading_events`."""
    archive = Archive(spark, data_dir)
    chain = [READER, ANALYTICS, date_reading_events]
    routes = [
        replace(route, transforms=chain)
        for route in archive.routes
        if route.name == "an"
    ]
    loader = create_trial_loader(archive, routes=routes)
    loader.load(archive).checked()
    loaded_df = _read_back(
        loader, "an", f"{SOURCE_FILE} string, {_DATED_READER_COLUMNS}"
    )
    return loaded_df.withColumnRenamed(SOURCE_FILE, "file_name")


def date_reading_events(events: DataFrame) -> DataFrame:
    """Add ``event_date``, failing on whole-number ``activeseconds`` values above the maximum."""
    field = find_field(events, "activeseconds")
    if field and isinstance(field.dataType, NumericType):
        exceeds_max = F.expr(
            f"activeseconds > {MAX_ACTIVE_SECONDS} AND activeseconds % 1 = 0"
        )
        events = fail_where(
            events, exceeds_max, f"activeseconds is over {MAX_ACTIVE_SECONDS}"
        )
    return events.withColumn("event_date", F.to_date("timestamp"))


def load_shared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a ``newsroom`` folder with routes that share tables and return per-table totals."""
    archive = Archive(spark, data_dir)
    loader = create_trial_loader(
        archive, routes=[*archive.routes, *SHARED_TABLE_ROUTES]
    )
    loader.load(restore_landing_folder(archive, "newsroom").listing()).checked()
    return compute_table_totals(loader)


def load_raw_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack and load files stored as raw bytes, and return the outcome for each file."""
    archive = Archive(spark, data_dir)
    return (
        create_trial_loader(archive)
        .load(UploadSource(archive.table("raw_uploads")))
        .checked()
        .outcomes
    )


def replay_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry each file in the dead-letter queue, skipping tables it has since been loaded into."""
    archive = Archive(spark, data_dir)
    return _get_statuses(
        create_trial_loader(archive, continues=True).run(archive, REPLAY_ERRORS)
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted bulk load, skipping files that the audit log shows as loaded."""
    archive = Archive(spark, data_dir)
    statuses = _get_statuses(create_trial_loader(archive, continues=True).load(archive))
    return statuses.filter("table_name IS NOT NULL")


def write_audit_log(
    spark: SparkSession, data_dir: str, run_time: datetime = AUDITED_RUN_TIME
) -> DataFrame:
    """Load all feeds at ``run_time`` and return the audit table: loads, errors, added columns."""
    archive = Archive(spark, data_dir)
    loader = create_trial_loader(archive, clock=lambda: run_time)
    loader.load(archive).checked()
    return loader.journal.events()


def dead_letter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds and return the dead-lettered files with their table and failure reason."""
    archive = Archive(spark, data_dir)
    loader = create_trial_loader(archive)
    failures = loader.load(archive).checked().outcomes.filter("error IS NOT NULL")
    queued = failures.join(loader.journal.queue(), "file_name", "left_semi")
    return queued.selectExpr(*FILE_TABLE_KEYS, "error AS reason")


def evolve_and_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds and return each resulting column's type, origin and non-null count."""
    archive = Archive(spark, data_dir)
    loader = create_trial_loader(archive)
    report = loader.load(archive).checked()

    def describe_table(name: str) -> DataFrame:
        first_files = {
            column.name: column.first_file
            for column in report.new_columns.get(name, ())
        }
        origin = "added" if name in archive.catalog else "created"
        columns = loader.tables[name].columns()
        struct_exprs = [
            f"""struct({literal(name)}, {literal(column.lower())}, '{sql_type}',
                       '{origin if column in first_files else "existing"}',
                       {literal(first_files[column]) if column in first_files else "NULL"},
                       count(c{index}))"""
            for index, (column, sql_type) in enumerate(columns.items())
            if column not in INTERNAL_COLUMNS
        ]
        if not struct_exprs:
            return empty_df
        table_df = (
            loader.tables[name]
            .read()
            .toDF(*[f"c{index}" for index in range(len(columns))])
        )
        return table_df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")

    empty_df = create_local_dataframe(
        spark,
        [],
        "table_name string, column_name string, sql_type string, origin string,"
        " first_file string, non_null_rows bigint",
    )
    return reduce(
        DataFrame.union,
        run_concurrently(spark, describe_table, loader.tables),
        empty_df,
    )


def create_trial_loader(
    archive: Archive,
    tables: Collection[str] | None = None,
    warehouse: Warehouse | None = None,
    continues: bool = False,
    routes: Sequence[Route] | None = None,
    **options,
) -> Loader:
    """Create a loader and initialize its target tables from the archive's catalog.

    Uses ``routes`` if given, otherwise the archive's routes, optionally filtered to ``tables``.
    With ``continues``, the journal starts from the archive's audit log and dead-letter queue.
    """
    spark = archive.spark
    if routes is None:
        routes = [
            route
            for route in archive.routes
            if tables is None or route.table_name in tables
        ]
    history = archive if continues else None
    journal = Journal(spark, storage.create_scratch_folder(spark, "journal"), history)
    loader = Loader(
        routes, warehouse or CatalogWarehouse.scratch(spark), journal, **options
    )
    for name, table in loader.tables.items():
        table.evolve(archive.catalog.get(name, {}))
    return loader


def restore_landing_folder(
    archive: Archive, folder_name: str = "files"
) -> LandingFolder:
    """Restore the archive's landed files to a new landing folder named ``folder_name``."""
    root = f"{storage.create_scratch_folder(archive.spark, 'landing')}/{folder_name}"
    return restore_files(archive.files(), archive.table("feed_lines"), root)


def compute_table_totals(loader: Loader) -> DataFrame:
    """Return each table's logged ``loads`` and ``failures``, stored row count and schema."""
    table_keys = ["database_name", "schema_name", "table_name"]
    metadata_rows, table_dfs = [], []
    for name, routes in loader.routes_by_table.items():
        columns = {
            column.lower(): sql_type
            for column, sql_type in loader.tables[name].columns().items()
        }
        names = sorted(columns.keys() - INTERNAL_COLUMNS)
        metadata = (
            *[getattr(routes[0], key) for key in table_keys],
            names,
            [columns[n] for n in names],
        )
        metadata_rows += [(route.name, *metadata) for route in routes]
        if columns:
            table_dfs.append(
                loader.tables[name].read().selectExpr(literal(name), "'row'")
            )
    events = loader.journal.events().selectExpr("table_name AS route", "msg_type")
    count_conditions = {
        "loads": IS_LOAD,
        "failures": IS_ERROR,
        "table_rows": "msg_type = 'row'",
    }
    route_counts = aggregate(
        reduce(DataFrame.union, table_dfs, events),
        ["route"],
        *[
            f"count_if({condition}) AS {name}"
            for name, condition in count_conditions.items()
        ],
    )
    metadata_df = create_local_dataframe(
        loader.journal.spark,
        metadata_rows,
        "route string, database_name string, schema_name string, table_name string,"
        " column_names array<string>, column_types array<string>",
    )
    return aggregate(
        metadata_df.join(route_counts, "route", "left"),
        table_keys,
        *[f"coalesce(sum({name}), 0) AS {name}" for name in count_conditions],
        "any_value(column_names) AS column_names",
        "any_value(column_types) AS column_types",
    )


def _load_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema_ddl: str,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    archive = Archive(spark, data_dir)
    loader = create_trial_loader(archive, [table_name], warehouse)
    loader.load(archive).checked()
    return _read_back(loader, table_name, schema_ddl)


def _read_back(loader: Loader, table_name: str, schema_ddl: str) -> DataFrame:
    """Read a table and cast it to ``schema_ddl``, filling missing columns with nulls."""
    table = loader.tables.get(table_name)
    existing_columns = (
        {column.lower() for column in table.columns()} if table else set()
    )
    if not existing_columns:
        return create_local_dataframe(loader.journal.spark, [], schema_ddl)
    return table.read().selectExpr(
        *[
            f"try_cast({field.name if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in StructType.fromDDL(schema_ddl)
        ]
    )


def _get_statuses(report: LoadReport) -> DataFrame:
    return report.checked().outcomes.drop("error")
