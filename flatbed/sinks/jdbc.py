"""A warehouse backed by an external SQL database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.functions.value_types import TEXT_TYPE, to_declared_type
from flatbed.operators.evolution import ColumnTypes
from flatbed.operators.validation import INTERNAL_COLUMNS, WRITER_SLICE, TableLimits
from flatbed.session import is_local
from flatbed.sinks.base import Table

#: The session config key for the JDBC URL used by trial loads.
URL_SETTING = "spark.flatbed.jdbc.url"

# The ID of the partition that wrote each row. Lets reads partition evenly regardless of data skew.
_SLICE_COLUMN = {WRITER_SLICE: "INTEGER"}
_STAGING_ATTEMPTS = 3
# Derby doesn't report this limit.
_DERBY_MAX_COLUMNS = 1012
_TRANSFER_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "5000",
    "batchsize": "5000",
}


@dataclass(frozen=True)
class JdbcWarehouse:
    """A warehouse at a JDBC ``url``, where ``{database}`` is replaced with each route's database.

    ``properties`` are passed to every connection. ``connections`` caps open connections per table.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    schema_prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> JdbcWarehouse:
        """Create an empty warehouse using new schemas in the ``spark.flatbed.jdbc.url`` database.

        If that setting is absent, a local session falls back to an embedded Derby database.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url, schema_prefix=f"scratch_{uuid.uuid4().hex[:12]}_")
        if not is_local(spark):
            raise RuntimeError(
                f"executors can't reach an embedded database; set {URL_SETTING}"
            )
        folder = storage.create_scratch_folder(spark, "database").removeprefix("file:")
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{folder}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{folder}/{{database}};create=true")

    def table(
        self, name: str, database: str = "prod", schema: str = "etl"
    ) -> JdbcTable:
        return JdbcTable(self, database, self.schema_prefix + schema, name)


class JdbcTable(Table):
    def __init__(self, warehouse: JdbcWarehouse, database: str, schema: str, name: str):
        self.name = f"{_quote_identifier(schema)}.{_quote_identifier(name)}"
        self._warehouse = warehouse
        self._url = warehouse.url.replace("{database}", database)
        self._is_derby = self._url.startswith("jdbc:derby:")
        self._options = {**_TRANSFER_OPTIONS, **warehouse.properties}
        self._schema = schema
        self._bare_name = name

    def columns(self) -> dict[str, str]:
        if not self._exists():
            return {}
        schema = self._select().drop(WRITER_SLICE).schema
        return {
            column.name: to_declared_type(column.name, column.dataType)
            for column in schema
        }

    def limits(self) -> TableLimits:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            max_columns = (
                _DERBY_MAX_COLUMNS
                if self._is_derby
                else metadata.getMaxColumnsInTable()
            )
            max_name_length = metadata.getMaxColumnNameLength()
            precisions = dict(
                _fetch_rows(metadata.getTypeInfo(), "TYPE_NAME", "PRECISION")
            )
        defaults = TableLimits()
        return TableLimits(
            (
                min(max_columns - len(INTERNAL_COLUMNS), defaults.columns)
                if max_columns
                else defaults.columns
            ),
            max_name_length or defaults.name_length,
            int(precisions.get("DECIMAL") or defaults.decimal_digits),
            takes_empty_name=False,
        )

    def read(self) -> DataFrame:
        df = self._select()
        if WRITER_SLICE in df.columns:
            num_partitions = self._warehouse.connections
            bounds = {"lowerBound": 0, "upperBound": num_partitions}
            df = self._select(
                column=WRITER_SLICE, numPartitions=num_partitions, **bounds
            )
        return df.drop(WRITER_SLICE)

    def insert(self, df: DataFrame) -> None:
        """Write to a staging table in parallel, then insert into the target in one transaction.

        Spark commits each task separately, so a direct write could leave a partial batch on
        failure. A task lost just after committing is retried and stages duplicate rows; a row count
        check detects this and restarts staging.
        """
        if WRITER_SLICE not in self._select().columns:
            self._add_columns(_SLICE_COLUMN)
        columns = self.columns() | _SLICE_COLUMN
        names = ", ".join(map(_quote_identifier, columns))
        for _ in range(_STAGING_ATTEMPTS):
            with self._staging_table(columns) as staging_table:
                if self._write(df, staging_table) == self._count(staging_table):
                    self._execute(
                        f"INSERT INTO {self.name} ({names}) SELECT {names} FROM {staging_table}"
                    )
                    return
        raise RuntimeError(
            f"some rows for {self.name} were staged twice in every attempt"
        )

    def _create(self, columns: ColumnTypes) -> None:
        with self._connection() as connection:
            schemas = _fetch_rows(connection.getMetaData().getSchemas(), "TABLE_SCHEM")
        if (self._schema,) not in schemas:
            self._execute(f"CREATE SCHEMA {_quote_identifier(self._schema)}")
        self._execute(f"CREATE TABLE {self.name} ({', '.join(self._declare(columns))})")

    def _add_columns(self, columns: ColumnTypes) -> None:
        self._execute(
            *[f"ALTER TABLE {self.name} ADD {ddl}" for ddl in self._declare(columns)]
        )

    def _declare(self, columns: ColumnTypes) -> list[str]:
        # Spark binds null strings as CLOBs on Derby, which rejects them in VARCHAR columns.
        text_type = "CLOB" if self._is_derby else TEXT_TYPE
        return [
            f"{_quote_identifier(name)} {text_type if sql_type == TEXT_TYPE else sql_type}"
            for name, sql_type in columns.items()
        ]

    def _exists(self) -> bool:
        # ``getTables`` treats "_" as a wildcard, so check its results for an exact match.
        with self._connection() as connection:
            matches = connection.getMetaData().getTables(
                None, self._schema, self._bare_name, None
            )
            return (self._schema, self._bare_name) in _fetch_rows(
                matches, "TABLE_SCHEM", "TABLE_NAME"
            )

    def _select(self, **partitioning) -> DataFrame:
        reader = self._warehouse.spark.read
        return reader.jdbc(
            self._url, self.name, properties=self._options, **partitioning
        )

    def _write(self, df: DataFrame, table: str) -> int:
        observation = Observation()
        (
            df.repartition(self._warehouse.connections)
            .withColumn(WRITER_SLICE, F.spark_partition_id())
            .observe(observation, F.count("*").alias("rows"))
            .write.jdbc(self._url, table, "append", self._options)
        )
        return observation.get["rows"]

    def _count(self, table: str) -> int:
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table}"
            )
            return int(_fetch_rows(result, 1)[0][0])

    @contextmanager
    def _staging_table(self, columns: ColumnTypes) -> Iterator[str]:
        name = f"{_quote_identifier(self._schema)}.{_quote_identifier(f'flatbed_staging_{uuid.uuid4().hex}')}"
        self._execute(f"CREATE TABLE {name} ({', '.join(self._declare(columns))})")
        try:
            yield name
        finally:
            self._execute(f"DROP TABLE {name}")

    def _execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self):
        java = self._warehouse.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._warehouse.properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _fetch_rows(result_set, *columns: str | int) -> list[tuple[str, ...]]:
    rows = []
    with closing(result_set):
        while result_set.next():
            rows.append(tuple(result_set.getString(column) for column in columns))
    return rows
