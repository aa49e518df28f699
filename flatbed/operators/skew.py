"""Skew-tolerant joins and window operations for groups too large for one task.

A plain window sends a whole group to one task, which fails when the group spans every file in a
feed. These operators salt or range-partition each group, process the partitions separately, and
combine them through one summary row per partition. Those joins are sort-merge joins: a large
group's rows can compress so well that the optimizer would underestimate them and broadcast them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from flatbed import storage
from flatbed.functions.sql_text import column, make_unique_name

NUM_SALT_BUCKETS = 1024

#: The session config key for the maximum size, in bytes, of a broadcast lookup table.
BROADCAST_SETTING = "spark.flatbed.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 48
_MAX_SALTS_PER_KEY = 50_000
_MIN_ROWS_PER_SALT = 256


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_by: Column
) -> DataFrame:
    """Left join ``lookup_df`` onto ``df`` by ``join_keys``, using null-safe equality.

    The lookup table is measured and broadcast if it is small enough. Otherwise hot keys are salted
    by ``salt_by``, so that no task receives all rows for a hot key. Both inputs are read more than
    once and should be materialized or cheap to recompute.
    """
    if fits_broadcast(lookup_df):
        return _left_join(df, F.broadcast(lookup_df), join_keys)

    salt_col = make_unique_name("_salt", [*df.columns, *lookup_df.columns])
    hot_keys_df = F.broadcast(_compute_hot_key_salt_counts(df, join_keys, salt_col))
    num_salts = F.coalesce(salt_col, F.lit(1))
    left_df = _left_join(df, hot_keys_df, join_keys).withColumn(
        salt_col, F.pmod(F.xxhash64(salt_by), num_salts)
    )
    right_df = _left_join(lookup_df, hot_keys_df, join_keys).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _left_join(left_df, right_df.hint("merge"), [*join_keys, salt_col]).drop(
        salt_col
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated uncompressed size is within the session's broadcast limit."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("bigint")
    for field in df.schema:
        value = column(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(value))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += 4 * F.zeroifnull(F.octet_length(value.cast("string")))
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= int(max_bytes)


def _compute_hot_key_salt_counts(
    df: DataFrame, join_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return the salt count of each key that needs several, limited by ``_MAX_SALTS_PER_KEY``."""
    key_aliases = [f"key{index}" for index in range(len(join_keys))]
    rows_per_salt = max(df.count() // _MAX_SALTS_PER_KEY, _MIN_ROWS_PER_SALT)
    counts_df = (
        df.select(*map(column, join_keys))
        .toDF(*key_aliases)
        .groupBy(*key_aliases)
        .count()
    )
    hot_keys_df = counts_df.filter(f"count > {rows_per_salt}").selectExpr(
        *key_aliases, f"ceil(count / {rows_per_salt}) AS n"
    )
    return storage.stage(hot_keys_df, "hot-keys").toDF(*join_keys, output_col)


def _left_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    existing_cols = [*left_df.columns, *right_df.columns]
    aliases = {
        key: make_unique_name(f"_key{index}", existing_cols)
        for index, key in enumerate(join_keys)
    }
    conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def with_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    salt_by: str,
    aggregates: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add group-level aggregates to each row. Group keys must not be null.

    ``aggregates`` maps each output column to a function (``sum``, ``min`` or ``max``) and the SQL
    expression to aggregate. ``salt_by`` is a column with high cardinality within large groups.
    """
    salt_expr = f"pmod(xxhash64({salt_by}), {NUM_SALT_BUCKETS}) AS _salt"
    salted_df = storage.stage(df.selectExpr("*", salt_expr), "salted")
    partials_df = salted_df.groupBy(*group_cols, "_salt").agg(
        *[
            F.expr(f"{func}({expr}) AS {name}")
            for name, (func, expr) in aggregates.items()
        ]
    )
    group_window = f"OVER (PARTITION BY {', '.join(group_cols)})"
    total_exprs = [
        f"{func}({name}) {group_window} AS {name}"
        for name, (func, _) in aggregates.items()
    ]
    totals_df = partials_df.selectExpr(*group_cols, "_salt", *total_exprs).hint("merge")
    return salted_df.join(totals_df, [*group_cols, "_salt"]).drop("_salt")


def with_previous_row(
    df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, the preceding row in the group as a struct, or null for the first row."""
    partitioned_df = _partition_by_range(df, group_col, order_by)
    group_window = Window.partitionBy(group_col).orderBy("_range")
    row_struct = F.struct(*df.columns)
    boundary_rows_df = (
        partitioned_df.groupBy(group_col, "_range")
        .agg(F.max_by(row_struct, F.struct(*order_by)).alias("last"))
        .select("last.*", F.lead("_range").over(group_window).alias("_range"))
        .filter("_range IS NOT NULL")
        .selectExpr("*", "true AS _handed_on")
    )
    range_window = Window.partitionBy(group_col, "_range").orderBy(*order_by)
    return (
        partitioned_df.unionByName(boundary_rows_df, allowMissingColumns=True)
        .withColumn("previous", F.lag(row_struct).over(range_window))
        .filter("_handed_on IS NULL")
        .drop("_range", "_handed_on")
    )


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group, sorted by ``order_by``."""
    partitioned_df = _partition_by_range(df, group_col, order_by)
    offsets_df = (
        partitioned_df.groupBy(group_col, "_range")
        .count()
        .selectExpr(
            group_col,
            "_range",
            f"sum(count) OVER (PARTITION BY {group_col} ORDER BY _range) - count AS _offset",
        )
    )
    range_window = Window.partitionBy(group_col, "_range").orderBy(*order_by)
    return (
        partitioned_df.join(offsets_df.hint("merge"), [group_col, "_range"])
        .withColumn(output_col, F.col("_offset") + F.row_number().over(range_window))
        .drop("_range", "_offset")
    )


def _partition_by_range(
    df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows into numbered partitions of roughly equal size.

    The boundaries are sampled, so the result is staged: every reader and every retried task must
    see the same boundaries.
    """
    partitioned_df = df.repartitionByRange(group_col, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    return storage.stage(partitioned_df, "ranges")
