"""Serialising results as JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# NULL fields are written as JSON null, never dropped; dates as yyyy-MM-dd.
JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def json_line(df: DataFrame) -> Column:
    """One JSON object per row holding every column of ``df``."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)


def export_json(df: DataFrame) -> DataFrame:
    """A single ``line`` column: each row serialised as one JSON object."""
    return df.select(json_line(df).alias("line"))


def write_json_lines(lines: DataFrame, path: str) -> None:
    """Write a ``line`` column as a folder of gzipped JSON-lines text files, which
    Spark reads like plain ones. A gzipped file is read by one task, so each holds
    a million lines at most."""
    lines.select("line").write.mode("overwrite").option("compression", "gzip").option("maxRecordsPerFile", 1_000_000).text(path)
