"""Small hand-built registries for edge-case tests. All names, ids and
identifiers in these tables are made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vaxspark.sources import schemas
from vaxspark.sources.registry import Registry


def table(spark: SparkSession, name: str, rows: list[dict]):
    schema = schemas.ALL[name]
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def registry(spark: SparkSession, **tables: list[dict]) -> Registry:
    built = {name: table(spark, name, tables.get(name, [])) for name in schemas.ALL}
    return Registry(spark, None, **built)
