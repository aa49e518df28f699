"""A warehouse of Parquet tables in Spark's catalog."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from flatbed import storage
from flatbed.functions.sql_text import identifier
from flatbed.functions.value_types import to_declared_type, to_spark_type
from flatbed.operators.evolution import ColumnTypes
from flatbed.sinks.base import Table

_SWITCHED = "_SWITCHED"


class CatalogWarehouse:
    """Stores ``database.schema.name`` as the Spark table ``<prefix>database_schema.name``.

    Data files are stored in ``root/database/schema/name``. Adding a column is a metadata-only
    change: existing files are not rewritten and return null for the new column.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = storage.qualify_path(spark, str(root))
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> CatalogWarehouse:
        """Create an empty, isolated warehouse in the shared scratch space."""
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        return cls(spark, storage.create_scratch_folder(spark, "warehouse"), prefix)

    def table(
        self, name: str, database: str = "prod", schema: str = "etl"
    ) -> CatalogTable:
        namespace = f"{self.prefix}{database}_{schema}"
        return CatalogTable(
            self.spark, namespace, name, f"{self.root}/{database}/{schema}"
        )


class CatalogTable(Table):
    def __init__(
        self, spark: SparkSession, namespace: str, name: str, namespace_folder: str
    ):
        self.spark = spark
        self.name = f"{identifier(namespace)}.{identifier(name)}"
        self._first_folder = f"{namespace_folder}/{name}"
        self._rewrites = f"{namespace_folder}/{name}.rewrites"
        self._namespace = identifier(namespace)
        self._namespace_folder = namespace_folder

    def columns(self) -> dict[str, str]:
        if not self._exists():
            return {}
        schema = self.spark.table(self.name).schema
        return {
            field.name: to_declared_type(field.name, field.dataType) for field in schema
        }

    def insert(self, df: DataFrame) -> None:
        # Use SQL because ``insertInto`` would ignore the write options.
        options = ", ".join(
            f"'{key}' '{value}'" for key, value in storage.append_options().items()
        )
        statement = f"INSERT INTO IDENTIFIER(:name) WITH ({options}) TABLE {{rows}}"
        df.sparkSession.sql(statement, {"name": self.name}, rows=df)
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        self._exists()
        return self.spark.table(self.name)

    def rewrite(self, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` to populate a new folder, then make that folder the table's location.

        ``write_fn`` must write all the table's columns and may use subfolders. A failure before the
        switch leaves the table unchanged. Old files are retained for in-flight readers.
        """
        latest_version = max(self._finished_rewrites(), default="/0-").rpartition("/")[
            2
        ]
        folder = f"{self._rewrites}/{int(latest_version.partition('-')[0]) + 1:09}-{uuid.uuid4().hex}"
        write_fn(folder)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION ?", [folder])
        storage.create_marker(self.spark, folder, _SWITCHED)

    def _finished_rewrites(self) -> list[str]:
        markers = storage.glob(self.spark, self._rewrites, f"*/{_SWITCHED}")
        return [marker.rpartition("/")[0] for marker in markers]

    def _folder(self) -> str:
        return max(self._finished_rewrites(), default=self._first_folder)

    def _exists(self) -> bool:
        """Return whether the table exists, re-registering it from its folder if needed.

        Without a metastore, catalog entries don't persist across sessions.
        """
        if self.spark.catalog.tableExists(self.name):
            return True
        if not storage.exists(self.spark, f"{(folder := self._folder())}/_SUCCESS"):
            return False
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        self._register(reader.parquet(storage.escape_glob(folder)).schema)
        return True

    def _create(self, columns: ColumnTypes) -> None:
        fields = [
            StructField(name, to_spark_type(sql_type))
            for name, sql_type in columns.items()
        ]
        self._register(StructType(fields))

    def _register(self, schema: StructType) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._namespace} LOCATION ?",
            [self._namespace_folder],
        )
        storage.make_folder(self.spark, folder := self._folder())
        options = {"recursiveFileLookup": "true"}
        self.spark.catalog.createTable(self.name, folder, "parquet", schema, **options)

    def _add_columns(self, columns: ColumnTypes) -> None:
        # Column names come from feed data, so bind them as parameters. Named parameters are
        # required because Spark 4.1 misorders positional parameters when there are more than four.
        parameters = {
            f"name_{index}": identifier(name) for index, name in enumerate(columns)
        }
        column_defs = ", ".join(
            f"IDENTIFIER(:{parameter}) {to_spark_type(sql_type).simpleString()}"
            for parameter, sql_type in zip(parameters, columns.values(), strict=True)
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMNS ({column_defs})", parameters
        )
