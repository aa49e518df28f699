"""Loading for routes with chained or user-defined transforms.

Each file is first validated and has its schema inferred, as on any other route. A leading built-in
transform is applied at that point. The remaining transforms need a DataFrame, so they run once per
*shape*: a group of files with an identical schema. Their output is validated and loaded like any
other rows.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import defaultdict
from contextvars import ContextVar
from dataclasses import replace
from functools import partial, reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField, StructType, TimestampType

from flatbed import storage
from flatbed.errors import MissingFieldError, format_error
from flatbed.functions import value_types as kinds
from flatbed.functions.arrays import value_text
from flatbed.functions.sql_text import column, is_one_of, literal
from flatbed.functions.times import to_utc_ntz
from flatbed.loading.narrowing import bisect_failures
from flatbed.loading.table_load import BLOCK_WRITE_OPTIONS, unpack_blocks
from flatbed.operators.blocks import SUMS, TEXTS
from flatbed.operators.evolution import to_warehouse_columns
from flatbed.operators.faults import explain_defects
from flatbed.operators.feed_rows import IS_BLANK, FeedRows, build_flat_blocks
from flatbed.operators.grouping import aggregate
from flatbed.operators.nested_schema import infer_fields, build_schema
from flatbed.operators.routing import Route
from flatbed.operators.skew import lookup_join
from flatbed.operators.transforms import PASSTHROUGH, apply_transforms
from flatbed.operators.validation import (
    SOURCE_FILE,
    TOO_MANY_COLUMNS,
    TableLimits,
    inspect_files,
)
from flatbed.session import create_local_dataframe, run_concurrently

logger = logging.getLogger(__name__)

# Defects that prevent a file from being transformed. All others are checked after the full chain.
_IS_FATAL = is_one_of(
    "reason",
    [
        "unreadable_file",
        "malformed_line",
        "name_collision",
        "missing_field",
        TOO_MANY_COLUMNS,
    ],
)
_ARRAY = "ARRAY"
_SCHEMA_BATCH_SIZE = 1000
_OUTPUT_SCHEMA = """
    file_name string, error string, names array<string>, types array<int>, texts array<string>"""

# SQL for a file's schema as (name, type) pairs: nested JSON, JSON after built-in rules, and CSV.
_NESTED_FIELDS = "sort_array(collect_list(array(field_path, field_type)))"
_FLAT_FIELDS = f"""sort_array(zip_with(
    new_columns.name,
    zip_with(new_columns.kinds, new_columns.digits,
             (kinds, digits) -> IF(kinds = {kinds.ARRAY}, '{_ARRAY}', {kinds.NARROWEST_TYPE})),
    (name, type) -> array(name, type)))"""
_CSV_FIELDS = (
    f"transform(sequence(0, width - 1), n -> array('_c' || n, '{kinds.TEXT_TYPE}'))"
)

_rejections: ContextVar[list[DataFrame] | None] = ContextVar("refusals", default=None)


def fail_where(batch: DataFrame, condition: Column, message: str) -> DataFrame:
    """Raise an error for any row that matches the condition. Intended for use in transforms.

    During a load, this fails only the files with matching rows and finds them in a single pass.
    Other errors also fail only the affected files, but cost several extra Spark jobs per file.
    """
    if (rejections := _rejections.get()) is None or SOURCE_FILE not in batch.columns:
        return batch.filter(F.when(condition, F.raise_error(message)).otherwise(True))
    error = F.lit(f"transform_failed: {message}")
    rejections.append(
        batch.filter(condition).select(SOURCE_FILE, error).toDF("file_name", "error")
    )
    return batch


class CustomLoad:
    """Applies a custom route's transforms to its input lines."""

    def __init__(self, route: Route, lines: DataFrame):
        self._spark = lines.sparkSession
        self._route = route
        self._is_nested = route.is_json and route.rules is PASSTHROUGH
        self._limits = {route.name: TableLimits()}
        self._folder = storage.create_scratch_folder(self._spark, "transformed")
        self._outputs: list[str] = []
        self._errors: list[tuple[str, str]] = []
        #: The warehouse types of each column in the transforms' output schemas.
        self.declared_types: dict[str, set[str]] = defaultdict(set)

        lines = storage.stage(lines, "lines") if self._is_nested else lines
        raw = FeedRows.parse(
            lines, [route], SUMS if self._is_nested else TEXTS, numbered=True
        )
        self._raw = replace(
            raw, blocks=storage.stage(raw.blocks, "blocks", BLOCK_WRITE_OPTIONS)
        )
        self._files = storage.stage(self._with_shapes(lines), "shapes")
        self._input_schema = self._store_by_shape(lines)

        shapes = self._files.filter("shape IS NOT NULL")
        shapes = aggregate(shapes, ["shape", "fields"], "min(file_name) AS file_name")
        shape_iter = shapes.toLocalIterator()
        while shape_batch := list(islice(shape_iter, _SCHEMA_BATCH_SIZE)):
            run_concurrently(self._spark, self._transform_shape, shape_batch)

    def feed(self) -> FeedRows:
        """Return the transformed rows as a feed with no further rules to apply."""
        rows = (
            self._output()
            .filter("error IS NULL")
            .selectExpr(
                "*",
                self._route_column,
                "false AS unreadable",
                "BIGINT(NULL) AS line_no",
            )
        )
        kind_sql = f"IF(types[place] = {kinds.INTEGER}, {kinds.integer_kind_sql('text')}, types[place])"
        output_route = replace(self._route, file_format="json", transforms=())
        return FeedRows(
            build_flat_blocks(rows, "names[place]", kind_sql), [output_route]
        )

    def failures(self) -> DataFrame:
        """Return the failed files, each with its route and ``error``."""
        raised_df = create_local_dataframe(
            self._spark, self._errors, "file_name string, error string"
        )
        recorded_dfs = [
            df.select("file_name", "error") for df in (self._files, self._output())
        ]
        errors = reduce(DataFrame.union, recorded_dfs, raised_df).filter(
            "error IS NOT NULL"
        )
        return aggregate(
            errors, ["file_name", self._route_column], "min(error) AS error"
        )

    def faults(self) -> DataFrame:
        """Return defect details for files that were rejected before the transforms ran."""
        return explain_defects(self._raw, {}, self._limits).filter(_IS_FATAL)

    @property
    def _route_column(self) -> str:
        return f"{literal(self._route.name)} AS table_name"

    def _with_shapes(self, lines: DataFrame) -> DataFrame:
        """Return per-file validation results with an ``error``, or ``fields`` and a ``shape`` hash."""
        validation_df = inspect_files(self._raw, {}, self._limits)
        fields_sql = _FLAT_FIELDS if self._route.is_json else _CSV_FIELDS
        if self._is_nested:
            inferred_fields = infer_fields(lines, ["file_name"])
            nested_schemas = aggregate(
                inferred_fields, ["file_name"], f"{_NESTED_FIELDS} AS nested"
            )
            validation_df = validation_df.join(nested_schemas, "file_name", "left")
            fields_sql = "coalesce(nested, array())"
        shape_key = "fields || file_name" if self._route.file_by_file else "fields"
        return validation_df.selectExpr(
            "file_name",
            "row_count",
            "discarded",
            "fills",
            f"get(filter(defects, reason -> {_IS_FATAL}), 0) AS error",
            f"to_json({fields_sql}) AS fields",
        ).selectExpr(
            "*", f"IF(error IS NULL AND row_count > 0, md5({shape_key}), NULL) AS shape"
        )

    def _store_by_shape(self, lines: DataFrame) -> StructType:
        rows = lines.filter(f"NOT {IS_BLANK}") if self._is_nested else self._raw.blocks
        files = self._files.select("file_name", "shape", "discarded", "fills")
        position = F.col("line_no" if self._is_nested else "row_lines")
        inputs = lookup_join(rows, files, ["file_name"], position).filter(
            "shape IS NOT NULL"
        )
        writer = inputs.write.options(
            **({} if self._is_nested else BLOCK_WRITE_OPTIONS)
        )
        writer.partitionBy("shape").parquet(f"{self._folder}/inputs")
        return inputs.drop("shape").schema

    def _transform_shape(self, shape: Row) -> None:
        folder = storage.escape_glob(f"{self._folder}/inputs/shape={shape.shape}")
        inputs = self._spark.read.schema(self._input_schema).parquet(folder)
        files = self._files.filter(F.col("shape") == shape.shape)

        def try_transform(condition: str) -> Exception | None:
            output, error = self._plan(inputs.filter(condition), shape)
            # An error that also occurs on empty input is a schema error, so it affects every file.
            if error and _error_signature(
                self._plan(inputs.limit(0), shape)[1]
            ) == _error_signature(error):
                output = files.select(
                    "file_name", F.lit(_format_error(error)).alias("error")
                )
            return error if output is None else self._write(output)

        failures = bisect_failures(
            files, try_transform, partial(run_concurrently, self._spark)
        )
        self._errors += [
            (name, _format_error(error)) for name, error in failures.items()
        ]

    def _plan(
        self, inputs: DataFrame, shape: Row
    ) -> tuple[DataFrame | None, Exception | None]:
        """Return the output DataFrame, or the error raised while building its query plan."""
        token = _rejections.set(rejections := [])
        try:
            batch = self._parse(inputs, json.loads(shape.fields))
            if self._route.file_by_file:
                batch = apply_transforms(batch.drop(SOURCE_FILE), self._route.functions)
                batch = batch.withColumn(SOURCE_FILE, F.lit(shape.file_name))
            else:
                batch = apply_transforms(batch, self._route.functions)
            union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
            return reduce(union_by_name, rejections, self._as_texts(batch)), None
        except Exception as error:
            return None, error
        finally:
            _rejections.reset(token)

    def _write(self, output: DataFrame) -> Exception | None:
        folder = f"{self._folder}/{uuid.uuid4().hex}"
        try:
            output.write.parquet(folder)
        except Exception as error:
            return error
        self._outputs.append(storage.escape_glob(folder))
        return None

    def _output(self) -> DataFrame:
        return self._spark.read.schema(_OUTPUT_SCHEMA).parquet(*self._outputs)

    def _parse(self, inputs: DataFrame, fields: list[list[str]]) -> DataFrame:
        """Build the transforms' input batch. Arrays left by built-in rules have string elements."""
        if self._is_nested:
            record = F.from_json("body", build_schema(fields), {"mode": "FAILFAST"})
            parsed = inputs.select("file_name", record).toDF(SOURCE_FILE, "record")
            return parsed.select(SOURCE_FILE, "record.*")
        rules = self._route.rules
        columns = dict(fields) | rules.certain_columns
        array_names = [name for name, sql_type in columns.items() if sql_type == _ARRAY]
        text_columns = dict.fromkeys([*array_names, SOURCE_FILE], kinds.TEXT_TYPE)
        batch = unpack_blocks(inputs, rules, columns | text_columns)
        if rules.array_columns is None:
            return batch
        parsed_arrays = {
            name: F.from_json(column(name), "array<string>") for name in array_names
        }
        return batch.withColumns(parsed_arrays)

    def _as_texts(self, batch: DataFrame) -> DataFrame:
        """Serialize rows to a schema-independent format: arrays of names, types and string values."""
        if SOURCE_FILE not in batch.columns:
            raise MissingFieldError(
                f"a transform of {self._route.name!r} dropped {SOURCE_FILE!r}"
            )
        fields = [field for field in batch.schema if field.name != SOURCE_FILE]
        types = [kinds.kind_of(field.dataType) for field in fields]
        scalars = [field for field, kind in zip(fields, types) if kind != kinds.OBJECT]
        for name, sql_type in to_warehouse_columns(StructType(scalars)).items():
            self.declared_types[name].add(sql_type)
        names = ", ".join(literal(field.name.lower()) for field in fields)
        return batch.select(
            column(SOURCE_FILE).alias("file_name"),
            F.expr(f"CAST(array({names}) AS array<string>) AS names"),
            F.expr(f"CAST(array({', '.join(map(str, types))}) AS array<int>) AS types"),
            F.array(*map(_cast_to_string, fields)).cast("array<string>").alias("texts"),
        )


def _cast_to_string(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, FractionalType):
        return value_text(value, field.dataType)
    return (to_utc_ntz(value) if field.dataType == TimestampType() else value).cast(
        "string"
    )


def _error_signature(error: Exception | None) -> tuple[type, str]:
    """Return an error's type and first line, omitting the query plan that Spark appends."""
    return type(error), str(error).partition("\n")[0]


def _format_error(error: Exception) -> str:
    message = format_error("transform_failed", error)
    logger.warning(message)
    return message
