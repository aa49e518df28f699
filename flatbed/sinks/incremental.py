"""Incrementally updated Parquet tables that stay consistent when a batch is replayed."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flatbed import storage
from flatbed.session import Schema, create_local_dataframe

_NUM_DAY_PARTITIONS = 1024
_COMMITTED_PART = re.compile(r".*/batches-(\d+)-(\d+)-[0-9a-f]+(?=/_SUCCESS$)")


class _Part(NamedTuple):
    first: int
    last: int
    path: str


class BatchTable:
    """A table that commits each batch exactly once. Batch IDs must be increasing.

    Each batch is written to a new folder that becomes visible only on commit, so an interrupted
    write leaves the previous state readable. Batches that are already committed are skipped.

    With ``merge``, the table is keyed: the function must reduce any rows of the table's schema to
    one per key, regardless of order. Each batch is compacted with the newest parts that span no
    more batches than it does, and reads merge the few remaining parts. Each row is thus rewritten
    O(log n) times rather than once per batch. Superseded parts are retained for in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._merge = merge

    def add(self, df: DataFrame, batch_id: int) -> bool:
        """Commit a batch. Return False without evaluating ``df`` if it is already committed."""
        parts = self._parts()
        if parts and parts[0].last >= batch_id:
            return False
        first_batch_id, to_compact = batch_id, []
        if self._merge:
            while parts and parts[0].last - parts[0].first <= batch_id - first_batch_id:
                to_compact.append(parts.pop(0))
                first_batch_id = to_compact[-1].first
            df = self._merge(
                df.unionByName(self._read(to_compact)) if to_compact else df
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self._folder}/batches-{first_batch_id}-{batch_id}-{uuid.uuid4().hex}"
        )
        return True

    def append(self, df: DataFrame) -> None:
        """Commit ``df`` under the next batch ID."""
        parts = self._parts()
        self.add(df, parts[0].last + 1 if parts else 0)

    def read(self) -> DataFrame:
        parts = self._parts()
        df = self._read(parts)
        return self._merge(df) if self._merge and len(parts) > 1 else df

    def _parts(self) -> list[_Part]:
        """Return the committed parts not superseded by compaction, newest first."""
        markers = storage.glob(self._spark, self._folder, "batches-*/_SUCCESS")
        matches = filter(None, map(_COMMITTED_PART.match, markers))
        committed_parts = [
            _Part(int(match[1]), int(match[2]), match[0]) for match in matches
        ]
        active_parts: list[_Part] = []
        for part in sorted(committed_parts, key=lambda part: -part.last):
            if not active_parts or part.last < active_parts[-1].first:
                active_parts.append(part)
        return active_parts

    def _read(self, parts: list[_Part]) -> DataFrame:
        paths = [storage.escape_glob(part.path) for part in parts]
        return self._spark.read.schema(self._schema).parquet(*paths)


class DailyTable:
    """An append-only table partitioned by the date of its ``time_column``.

    It holds unbounded streaming state: each batch reads only the partitions for its own dates.
    Dates years apart can share a partition, which caps the partition count even with outlier
    timestamps.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: Schema, time_column: str
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._time = time_column

    def append(self, df: DataFrame) -> None:
        # Rebalance so a low-volume day gets one file and a high-volume day is split across tasks.
        day_sql = f"{_day_partition_sql(f'to_date({self._time})')} AS day"
        rebalanced_df = df.selectExpr("*", day_sql).hint("rebalance", "day")
        writer = rebalanced_df.write.mode("append").options(**storage.append_options())
        writer.partitionBy("day").parquet(self._folder)

    def read(self) -> DataFrame:
        return self._read(storage.glob(self._spark, self._folder, "day=*"))

    def read_around(self, df: DataFrame, seconds: int = 0) -> DataFrame:
        """Read the partitions for all dates within ``seconds`` of a timestamp in ``df``.

        A null timestamp selects the null partition. The result may include rows from other dates.
        """
        folders = storage.glob(self._spark, self._folder, "day=*")
        if not folders:
            return create_local_dataframe(self._spark, [], self._schema)
        start, end = (
            f"to_date({self._time} {sign} INTERVAL {seconds} SECONDS)" for sign in "-+"
        )
        days_df = df.selectExpr(f"explode_outer(sequence({start}, {end})) AS day")
        partitions = {
            str(day)
            for (day,) in days_df.selectExpr(_day_partition_sql("day"))
            .distinct()
            .collect()
        }
        return self._read(
            [folder for folder in folders if folder.rpartition("=")[2] in partitions]
        )

    def _read(self, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *map(storage.escape_glob, folders)
        )


def _day_partition_sql(date_sql: str) -> str:
    return f"coalesce(pmod(unix_date({date_sql}), {_NUM_DAY_PARTITIONS}), {_NUM_DAY_PARTITIONS})"
