"""Persistent loader state: the audit log, the failed-file queue and failure details."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flatbed import storage
from flatbed.functions.times import truncate_time_sql
from flatbed.operators.routing import FILE_TABLE_KEYS
from flatbed.operators.skew import fits_broadcast
from flatbed.session import create_local_dataframe
from flatbed.sources.archive import SCHEMAS, Archive

# Audit event types.
LOAD = "load"
ERROR = "error"
ADDED_COLUMN = "missing_column"

IS_LOAD = f"msg_type = '{LOAD}'"
IS_ERROR = f"msg_type = '{ERROR}'"

_AUDIT_EVENTS_TABLE = "audit_events"
_FAILED_QUEUE_TABLE = "failed_queue"
_HANDLED_MESSAGES_TABLE = "handled_messages"
_FAILURE_DETAILS_TABLE = "failure_details"
_MESSAGE_KEYS = ["message_id", "file_name"]
_OPTIONAL_FIELDS = {"row_count": "BIGINT", "error": "STRING", "column_name": "STRING"}


class Run(NamedTuple):
    verdicts: DataFrame
    #: Call once all of the run's changes are recorded in the audit log.
    close: Callable[[], None]


class Journal:
    """Stores loader state as append-only tables in ``folder``, using the archive layout.

    Rows are never deleted: a message is dequeued by appending an acknowledgement. If given,
    ``base_archive`` supplies an existing log and queue to extend without copying or modifying them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, base_archive: Archive | None = None
    ):
        self.spark = spark
        self._own = Archive(spark, folder)
        self._earlier = base_archive

    def events(self) -> DataFrame:
        return self._read(_AUDIT_EVENTS_TABLE)

    def queue(self) -> DataFrame:
        """Return the unacknowledged messages awaiting replay."""
        return self._read(_FAILED_QUEUE_TABLE).join(
            self._read(_HANDLED_MESSAGES_TABLE), _MESSAGE_KEYS, "left_anti"
        )

    def details(self) -> DataFrame:
        """Return every validation failure per file and attempt, with its column and line."""
        return self._read(_FAILURE_DETAILS_TABLE)

    def has_events(self) -> bool:
        return bool(self._archives_with(_AUDIT_EVENTS_TABLE))

    def loaded_pairs(self, files_df: DataFrame) -> DataFrame:
        """Return the distinct file and table pairs that have a load event.

        Files not in ``files_df`` may be omitted: if it is small enough to broadcast, the log is
        filtered first to avoid shuffling irrelevant rows.
        """
        loads_df = self.events().filter(IS_LOAD)
        names_df = files_df.select("file_name")
        if fits_broadcast(names_df):
            loads_df = loads_df.join(
                names_df.hint("broadcast"), "file_name", "left_semi"
            )
        return loads_df.select(*FILE_TABLE_KEYS).distinct()

    def log(self, events_df: DataFrame) -> None:
        """Append audit events, truncating times to the minute. Optional fields default to null."""
        optional_exprs = [
            f"{sql_type}({name if name in events_df.columns else 'NULL'}) AS {name}"
            for name, sql_type in _OPTIONAL_FIELDS.items()
        ]
        minute_sql = f"{truncate_time_sql('logged_at', 'MINUTE')} AS logged_at"
        self._append(
            _AUDIT_EVENTS_TABLE,
            events_df.selectExpr(
                "msg_type", minute_sql, *optional_exprs, *FILE_TABLE_KEYS
            ),
        )

    def enqueue(self, failures_df: DataFrame) -> None:
        """Enqueue one message for each distinct ``file_name`` and ``sent_at``."""
        messages_df = failures_df.select("file_name", "sent_at").distinct()
        message_id_sql = f"xxhash64('{uuid.uuid4()}', file_name, sent_at) AS message_id"
        self._append(_FAILED_QUEUE_TABLE, messages_df.selectExpr(message_id_sql, "*"))

    def acknowledge(self, messages_df: DataFrame) -> None:
        """Mark messages as handled so they no longer appear in the queue."""
        self._append(_HANDLED_MESSAGES_TABLE, messages_df.select(*_MESSAGE_KEYS))

    def keep_details(self, details_df: DataFrame) -> None:
        self._append(_FAILURE_DETAILS_TABLE, details_df)

    def open_run(self, verdicts_df: DataFrame) -> Run:
        """Persist a run's planned actions and mark the run as open until it is closed.

        Data and audit events are committed separately. A leftover marker tells a later run to check
        for rows and columns that this run added without logging them.
        """
        run_id = uuid.uuid4().hex
        folder = f"{self._own.folder}/runs/{run_id}"
        verdicts_df.write.parquet(folder)
        stored_df = self.spark.read.schema(verdicts_df.schema).parquet(
            storage.escape_glob(folder)
        )
        return Run(
            stored_df,
            storage.create_marker(self.spark, f"{self._own.folder}/open", run_id),
        )

    def stopped_runs(self) -> list[str]:
        """Return the IDs of runs that are still marked as open and have not been reconciled."""
        open_ids, reconciled_ids = (
            {
                marker.rpartition("/")[2]
                for marker in storage.glob(self.spark, self._own.folder, pattern)
            }
            for pattern in ("open/*", "reconciled/*")
        )
        return sorted(open_ids - reconciled_ids)

    def verdicts_of(self, run_ids: list[str]) -> DataFrame:
        """Return the planned actions of the given runs, with a ``run_id`` column."""
        folders = [
            storage.escape_glob(f"{self._own.folder}/runs/{run_id}")
            for run_id in run_ids
        ]
        run_id_sql = "split_part(_metadata.file_path, '/', -2) AS run_id"
        return self.spark.read.parquet(*folders).selectExpr("*", run_id_sql)

    def close_stopped_run(self, run_id: str) -> None:
        storage.create_marker(self.spark, f"{self._own.folder}/reconciled", run_id)

    def _append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").options(**storage.append_options()).parquet(
            self._own.path(name)
        )

    def _archives_with(self, name: str) -> list[Archive]:
        archives = filter(None, (self._earlier, self._own))
        return [
            archive
            for archive in archives
            if storage.exists(self.spark, archive.path(name))
        ]

    def _read(self, name: str) -> DataFrame:
        dfs = [archive.table(name) for archive in self._archives_with(name)]
        return reduce(
            DataFrame.unionByName,
            dfs or [create_local_dataframe(self.spark, [], SCHEMAS[name])],
        )
