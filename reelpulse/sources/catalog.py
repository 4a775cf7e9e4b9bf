"""The serving tables under names in Spark's catalog, for analysts who query with SQL alone.

``ServingCatalog`` declares a database with eight typed tables and fills them.
Any session on the same catalog finds them by name (``serving.batch_user_stats``),
without knowing this library or where the data lies.  The speed tables hold
current rows, not the log of their versions.

New rows are written to a folder of their own, and the table is then pointed
to it, so queries never see a table half filled.  A session that has read a
table before goes on reading the rows it knows until it runs ``REFRESH TABLE``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.schema import SERVING_TABLES, sort_key, table_schema
from reelpulse.session import scratch_path

DATABASE = "serving"
# Columns that only the stored logs need.
_LOG_ONLY = ("batch_id", "rating_sum")
SORT_KEY = "sort_key"


def catalog_columns(name: str) -> list[tuple[str, str]]:
    """Name and type of each column that analysts see of a serving table."""
    fields = table_schema(name).fields
    return [(f.name, f.dataType.simpleString()) for f in fields if f.name not in _LOG_ONLY]


class ServingCatalog:
    """Database ``database`` with its tables stored under ``root``, a folder shared by all its users."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = DATABASE):
        self.spark, self.database = spark, database
        self.root = (root or scratch_path(spark, "catalog")).rstrip("/")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def declare(self, tables=tuple(SERVING_TABLES)) -> None:
        """Create the database and tables that are missing; others keep their rows."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        for table in tables:
            if self.spark.catalog.tableExists(f"{self.database}.{table}"):
                continue
            columns = ", ".join(f"`{name}` {kind}" for name, kind in catalog_columns(table))
            empty = f"{self.root}/{table}/{uuid.uuid4().hex[:12]}"
            self.spark.createDataFrame([], ", ".join(f"{n} {k}" for n, k in catalog_columns(table))).write.parquet(empty)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet "
                f"LOCATION '{empty}' TBLPROPERTIES ('{SORT_KEY}' = '{','.join(sort_key(table))}')"
            )

    def fill(self, table: str, rows: DataFrame) -> None:
        """Replace the rows of a declared table, sorted by its key within each file."""
        typed = rows.select(*[F.col(name).cast(kind).alias(name) for name, kind in catalog_columns(table)])
        folder = f"{self.root}/{table}/{uuid.uuid4().hex[:12]}"
        typed.sortWithinPartitions(*sort_key(table)).write.parquet(folder)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(self.name(table))

    def tables(self) -> list[str]:
        """The serving tables that exist so far."""
        return [t for t in SERVING_TABLES if self.spark.catalog.tableExists(f"{self.database}.{t}")]

    def describe(self) -> DataFrame:
        """One row per table and column: position, type, place in the sort key and number of non-null values."""
        rows = None
        for table in self.tables():
            columns = self.spark.catalog.listColumns(f"{self.database}.{table}")
            sorted_by = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)} ('{SORT_KEY}')").first()["value"].split(",")
            counts = self.spark.table(self.name(table)).agg(*[F.count(c.name).alias(c.name) for c in columns])
            entries = [
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(i + 1).alias("position"),
                    F.lit(c.name).alias("column_name"),
                    F.lit(c.dataType).alias("data_type"),
                    F.lit(sorted_by.index(c.name) + 1 if c.name in sorted_by else None).cast("int").alias("sort_position"),
                    F.col(c.name).alias("non_null"),
                )
                for i, c in enumerate(columns)
            ]
            described = counts.select(F.inline(F.array(*entries)))
            rows = described if rows is None else rows.unionByName(described)
        if rows is None:
            return self.spark.createDataFrame(
                [], "table_name string, position int, column_name string, data_type string, sort_position int, non_null bigint"
            )
        return rows
