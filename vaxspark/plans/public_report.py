"""The public immunization report as one document.

Parameters are validated on the driver before any Spark work: missing or
malformed dates fall back to the ten years up to ``as_of``, a reversed range
is an error, and ``min_group`` is at least 1. The four parts hold the rows of
the report operators over the same range, but all come from one pass over the
doses, which leaves one row for each month, vaccine and clinic to gather into
the document's arrays.
"""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxspark.functions.columns import half_up_ratio, percent
from vaxspark.operators import reports
from vaxspark.sources.export import json_line
from vaxspark.sources.registry import Registry

DEFAULT_SPAN_DAYS = 3650
TOP_VACCINES = 8
_DATE = re.compile(r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})\s*$")


class ReportRangeError(ValueError):
    """The report's start date is after its end date."""


def parse_day(text: str | None) -> date | None:
    """A real calendar date written yyyy-M-d, else None."""
    if text is None:
        return None
    m = _DATE.match(text)
    if not m:
        return None
    try:
        return date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def report_filters(as_of: date, date_from: str | None, date_to: str | None, min_group: int | None) -> tuple[date, date, int]:
    start = parse_day(date_from) or as_of - timedelta(days=DEFAULT_SPAN_DAYS)
    end = parse_day(date_to) or as_of
    if start > end:
        raise ReportRangeError(f"date_from {start} is after date_to {end}")
    return start, end, max(1, int(min_group if min_group is not None else 1))


def _schema(r: Registry) -> T.StructType:
    spark = r.spark
    empty = r.replace(
        doses=spark.createDataFrame([], r.doses.schema),
        patients=spark.createDataFrame([], r.patients.schema),
    )
    doc = _document(empty, date(2000, 1, 1), date(2000, 1, 1), 1)
    return doc.schema


def _largest_first(groups: Column, name: str) -> Column:
    """Groups by doses, the largest first, then by name."""
    return F.array_sort(
        groups,
        lambda a, b: F.when(a["doses_applied"] > b["doses_applied"], -1)
        .when(a["doses_applied"] < b["doses_applied"], 1)
        .when(a[name] < b[name], -1)
        .when(a[name] > b[name], 1)
        .otherwise(0),
    )


def _document(r: Registry, start: date, end: date, min_group: int) -> DataFrame:
    kind, doses, children = F.col("kind"), F.col("doses_applied"), F.col("unique_patients")
    level, label = reports.report_tier(doses)
    month = F.struct(F.col("month").alias("period_start"), F.date_format("month", "yyyy-MM").alias("period_label"), doses, children)
    vaccine = F.struct(F.col("name").alias("vaccine_name"), doses, children)
    zone = F.struct(F.col("name").alias("zone_name"), doses, children, level.alias("risk_level"), label.alias("risk_label"))

    def figure(column: str) -> Column:
        """A figure of the whole range; 0 without doses."""
        return F.coalesce(F.max(F.when(kind == "all", F.col(column))), F.lit(0)).alias(column)

    parts = reports.report_groups(r, start, end).agg(
        *(figure(c) for c in ("doses_applied", "unique_patients", "delay_sum", "delays")),
        F.array_sort(F.collect_list(F.when(kind == "month", month))).alias("monthly"),
        _largest_first(F.collect_list(F.when(kind == "vaccine", vaccine)), "vaccine_name").alias("vaccines"),
        _largest_first(F.collect_list(F.when((kind == "zone") & (children >= min_group), zone)), "zone_name").alias("zones"),
    )
    target = r.patients.agg(F.count(F.lit(1)).alias("target_population"))
    kpis = F.struct(
        doses.alias("total_doses_applied"), "target_population", children.alias("reached_population"),
        percent(children, F.col("target_population")).alias("coverage_percent"),
        half_up_ratio(F.col("delay_sum"), F.col("delays")).alias("avg_delay_days"), F.size("zones").cast("long").alias("active_zones"),
    )
    share = lambda v: v.withField("share_percent", percent(v["doses_applied"], doses))
    # Both sides are a single row.
    return parts.crossJoin(target).select(
        F.lit(start).alias("date_from"), F.lit(end).alias("date_to"), F.lit(min_group).alias("min_group"), kpis.alias("kpis"),
        "monthly", F.transform(F.slice("vaccines", 1, TOP_VACCINES), share).alias("vaccines"), "zones",
    )


def public_report(
    r: Registry,
    as_of: date,
    date_from: str | None = None,
    date_to: str | None = None,
    min_group: int | None = 1,
) -> DataFrame:
    """One row: the applied filters, kpis, monthly, vaccines and zones. A
    reversed range gives no row."""
    try:
        start, end, group = report_filters(as_of, date_from, date_to, min_group)
    except ReportRangeError:
        return r.spark.createDataFrame([], _schema(r))
    return _document(r, start, end, group)


def report_json(report: DataFrame) -> DataFrame:
    """The report as one JSON document per row (ISO dates, decimals as
    numbers, NULLs kept)."""
    return report.select(json_line(report).alias("line"))
