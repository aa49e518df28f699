"""Tests for Spark catalog and JDBC warehouse tables, and for streaming sink tables."""

from __future__ import annotations

import uuid
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flatbed import CatalogWarehouse, JdbcWarehouse, Journal
from flatbed.errors import NameCollisionError, TypeConflictError, UnsupportedTypeError
from flatbed.operators.compaction import compact
from flatbed.session import create_local_dataframe
from flatbed.sinks.incremental import BatchTable, DailyTable
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(params=[CatalogWarehouse, JdbcWarehouse])
def table(request, spark):
    return request.param.scratch(spark).table("some_events")


def test_round_trip_preserves_values_and_special_column_names(spark, table):
    # 02:30 falls in the session time zone's DST gap on this date.
    first = (
        1,
        " é😀 ",
        datetime(2024, 3, 10, 2, 30),
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
    )
    first_schema = (
        "id bigint, text string, a timestamp_ntz, b timestamp_ntz, c timestamp_ntz"
    )
    special_names = ["a.b", 'say "x"; --', "`${env:home}`", "größe", "select"]
    second = (True, 0.1, Decimal(10**30), date(9999, 12, 31), "")
    second_schema = "a boolean, b double, c decimal(31,0), d date, e string"

    assert table.append(create_local_dataframe(spark, [first], first_schema)) == [
        "id",
        "text",
        "a",
        "b",
        "c",
    ]
    second_df = (
        create_local_dataframe(spark, [second], second_schema)
        .toDF(*special_names)
        .withColumn("ID", F.lit(2))
    )
    assert table.append(second_df) == special_names

    assert list(table.columns())[5:] == special_names
    assert_same_rows(table.read(), [(*first, *[None] * 5), (2, *[None] * 4, *second)])


def test_rejected_batch_leaves_table_unchanged(spark, table):
    table.append(spark.sql("SELECT 1 AS id, 'a' AS text"))
    expected_errors = {
        "array(1) AS nested": UnsupportedTypeError,
        "map(1, 1) AS nested": UnsupportedTypeError,
        "X'00' AS raw": UnsupportedTypeError,
        "'2' AS id": TypeConflictError,
        "2 AS FRESH": NameCollisionError,
    }
    for column, error in expected_errors.items():
        with pytest.raises(error):
            table.append(spark.sql(f"SELECT 1 AS fresh, {column}"))
    with pytest.raises(Exception, match="doesn't fit INTEGER"):
        table.append(spark.range(2**31 - 4, 2**31 + 1).withColumn("fresh", F.lit(1)))
    with pytest.raises(Exception, match="over 3 bytes"):
        table.append(spark.sql("SELECT 'éé' AS text, 1 AS fresh"), max_text_bytes=3)

    assert table.columns() == {"id": "INTEGER", "text": "VARCHAR(8192)"}
    assert_same_rows(table.read(), [(1, "a")])


def test_rows_staged_twice_by_task_retry_are_inserted_once(spark, monkeypatch):
    table = JdbcWarehouse.scratch(spark).table("events")
    write = table._write
    duplicate_dfs = [spark.range(1)]

    def write_with_retry(df, staging_table):
        if duplicate_dfs:
            write(duplicate_dfs.pop(), staging_table)
        return write(df, staging_table)

    monkeypatch.setattr(table, "_write", write_with_retry)
    table.append(spark.range(3))
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_session_without_metastore_recovers_existing_tables(spark, tmp_path):
    def open_table():
        return CatalogWarehouse(spark, tmp_path, f"session_{uuid.uuid4().hex}").table(
            "events"
        )

    open_table().append(spark.sql("SELECT 1 AS z"))
    open_table().append(spark.sql("SELECT 'x' AS a"))

    assert list(open_table().columns()) == ["z", "a"]
    assert_same_rows(open_table().read(), [(1, None), (None, "x")])


def test_rewrite_is_atomic(spark, tmp_path):
    def open_table():
        return CatalogWarehouse(spark, tmp_path, f"session_{uuid.uuid4().hex}").table(
            "events"
        )

    def write_then_interrupt(folder: str) -> None:
        table.read().limit(1).write.parquet(folder)
        raise KeyboardInterrupt

    table = open_table()
    table.append(spark.range(0, 6, 1, 6))
    table.rewrite(partial(compact, table.read(), {"parity": F.col("id") % 2}))
    assert len(table.read().inputFiles()) == 2
    with pytest.raises(KeyboardInterrupt):
        table.rewrite(write_then_interrupt)
    table.append(spark.sql("SELECT 6L AS id, 'x' AS later"))

    expected = [(i, "x" if i == 6 else None) for i in range(7)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(open_table().read(), expected)


def test_append_does_not_commit_orphan_files_from_killed_write(spark, tmp_path):
    def create_orphan_files(folder: Path) -> None:
        """Copy data files into _temporary to simulate task output awaiting the job commit."""
        for file in list(folder.rglob("part-*.parquet")):
            temp_path = (
                folder / "_temporary/0/task_1_0001_m_000000" / file.relative_to(folder)
            )
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            temp_path.with_name(f"part-left-{file.name}").write_bytes(file.read_bytes())

    df = spark.sql(
        "SELECT 'a.json' AS file_name, TIMESTAMP_NTZ '2024-10-14' AS sent_at"
    )
    table = CatalogWarehouse(spark, tmp_path, f"killed_{uuid.uuid4().hex}").table(
        "events"
    )
    journal = Journal(spark, str(tmp_path))
    daily_table = DailyTable(spark, f"{tmp_path}/daily", df.schema, "sent_at")
    counts = []
    for append, read, folder in [
        (table.append, table.read, "prod/etl/events"),
        (journal.enqueue, journal.queue, "failed_queue.parquet"),
        (daily_table.append, daily_table.read, "daily"),
    ]:
        append(df)
        create_orphan_files(tmp_path / folder)
        append(df)
        counts.append(read().count())

    assert counts == [2, 2, 2]


def test_batch_table_writes_are_idempotent_and_atomic(spark, tmp_path):
    def merge(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    table = BatchTable(spark, str(tmp_path), "key bigint, total bigint", merge)
    for batch_id in (0, 1, 1, 2, 3, 0, 4):
        table.add(
            spark.range(batch_id + 1).selectExpr("id AS key", "1L AS total"), batch_id
        )
    with pytest.raises(Exception, match="stopped"):
        table.add(
            spark.sql("SELECT 0L AS key, BIGINT(raise_error('stopped')) AS total"), 5
        )

    assert_same_rows(table.read(), [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)])


def test_compaction_splits_only_large_partitions_and_preserves_rows(spark, tmp_path):
    feed_expr = "IF(id % 100 = 0, 'quiet', NULL) AS feed"
    df = spark.range(6000).selectExpr(feed_expr, "md5(STRING(id)) AS x")
    df.write.parquet(f"{tmp_path}/grown")
    uncompacted_df = spark.read.parquet(f"{tmp_path}/grown")

    result_df = compact(
        uncompacted_df, {"feed": F.col("feed")}, f"{tmp_path}/compacted", 40_000
    )

    assert_same_rows(result_df.select("feed", "x"), collect_rows(df))
    file_counts = dict(
        collect_rows(
            result_df.groupBy("feed").agg(F.count_distinct("_metadata.file_path"))
        )
    )
    assert file_counts["quiet"] == 1 and file_counts[None] > 2
