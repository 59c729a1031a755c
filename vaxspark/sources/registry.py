"""Loading the registry as a bundle of typed DataFrames.

A registry lives in one folder holding one Parquet dataset per table
(``<folder>/<table>.parquet``). Tables are read lazily with their declared
schemas, so an operator that needs three tables scans only those three, and
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vaxspark.sources import schemas


def table_path(location: str, name: str) -> str:
    """Path of one table's Parquet dataset inside a registry folder."""
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schemas.ALL[name]).parquet(table_path(location, name))


class Registry:
    """Lazily loaded registry tables, addressable as attributes.

    ``Registry(spark, folder).doses`` reads ``folder/doses.parquet`` the first
    time it is used. Tables can be replaced with ``replace`` to run an operator
    over a changed registry without writing it first.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        paths: dict[str, list[str]] | None = None,
        **tables: DataFrame,
    ):
        self.spark = spark
        self.location = location
        self._paths = dict(paths or {})
        self._tables: dict[str, DataFrame] = dict(tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL:
            raise AttributeError(name)
        if name not in self._tables:
            if name in self._paths:
                self._tables[name] = self.spark.read.schema(schemas.ALL[name]).parquet(*self._paths[name])
            elif self.location is not None:
                self._tables[name] = read_table(self.spark, self.location, name)
            else:
                raise AttributeError(f"table {name} is not loaded and the registry has no folder")
        return self._tables[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Registry":
        """A registry that reads the given tables instead of the stored ones."""
        merged = dict(self._tables)
        merged.update(tables)
        return Registry(self.spark, self.location, self._paths, **merged)


def load(spark: SparkSession, location: str) -> Registry:
    """Open the registry stored in ``location``."""
    return Registry(spark, location)


def save(r: Registry, location: str, tables: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write the registry's tables, typed, as one Parquet dataset each.

    The dose facts are written sorted by patient within files so Parquet
    min/max statistics let a per-child lookup skip most row groups.
    """
    for name in tables or list(schemas.REGISTRY):
        df = getattr(r, name).select(*[f.name for f in schemas.ALL[name].fields])
        if name == "doses":
            df = df.sortWithinPartitions("patient_id", "applied_date")
        df.write.mode(mode).parquet(table_path(location, name))


def import_jdbc(spark: SparkSession, url: str, properties: dict[str, str], tables: dict[str, str] | None = None) -> Registry:
    """Open a live relational registry through JDBC, each table cast to its
    declared schema. ``tables`` maps registry names to source table names
    when they differ. Large tables are read in parallel when ``properties``
    carries ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions``; the JDBC driver jar must be on the classpath."""
    names = tables or {}
    loaded = {}
    for name, schema in schemas.REGISTRY.items():
        raw = spark.read.jdbc(url, names.get(name, name), properties=properties)
        loaded[name] = raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return Registry(spark, None, **loaded)
