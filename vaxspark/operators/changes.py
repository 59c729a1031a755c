"""Table changes: idempotent bulk loads, key assignment and cascading deletes.

Every change returns new DataFrames (never mutates in place); callers commit
them together through ``sources.store.VersionedRegistry``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxspark.functions.plan import BROADCAST_KEY_LIMIT, bounded_broadcast, fits_broadcast, table_fits, with_sequence
from vaxspark.sources.registry import Registry


def insert_missing(target: DataFrame, rows: DataFrame, key: str, order: list[Column]) -> tuple[DataFrame, DataFrame]:
    """Idempotent bulk insert of rows that carry their own key.

    Rows whose key already exists are skipped; among rows repeating a key in
    the batch the first by ``order`` wins (ties: any one). Rows without a key
    get new ones after the largest key. Returns (rows to append, per-row
    actions: key, action in 'inserted' / 'existing' / 'duplicate').
    """
    place = Window.partitionBy(key).orderBy(*order, F.xxhash64(*target.columns))
    ranked = rows.filter(F.col(key).isNotNull()).withColumn("_place", F.row_number().over(place))
    existing = target.select(F.col(key).alias("_existing_key"), F.lit(True).alias("_exists")).distinct()
    tagged = ranked.join(existing, ranked[key] == existing["_existing_key"], "left")
    action = (
        F.when(F.col("_exists").isNotNull(), F.lit("existing"))
        .when(F.col("_place") > 1, F.lit("duplicate"))
        .otherwise(F.lit("inserted"))
    )
    tagged = tagged.withColumn("action", action)
    new_rows = tagged.filter(F.col("action") == "inserted").select(*target.columns)
    actions = tagged.select(F.col(key).alias("key"), "action")
    keyless = rows.filter(F.col(key).isNull())
    if not keyless.isEmpty():
        known = target.select(key).unionByName(new_rows.select(key))
        numbered = append_with_ids(known, keyless, key, [*order, F.xxhash64(*target.columns)]).select(*target.columns)
        new_rows = new_rows.unionByName(numbered)
        actions = actions.unionByName(numbered.select(F.col(key).alias("key"), F.lit("inserted").alias("action")))
    return new_rows, actions


def append_with_ids(target: DataFrame, rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Give new rows keys continuing after the current maximum, in ``order``.

    The numbering is a range-partitioned sequence, not a single-partition
    window, so a large batch is numbered in parallel.
    """
    base = target.agg(F.max(key)).first()[0] or 0
    numbered = with_sequence(rows, order, "_n")
    return numbered.withColumn(key, (F.lit(base) + F.col("_n")).cast("long")).drop("_n")


def without(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A change that drops the rows with one of ``keys`` (one column).

    The keys are shipped to the rows where they fit, else a few keys with most
    rows, such as vaccines, would draw a whole table into a few tasks."""
    keys = keys.distinct()
    shipped = bounded_broadcast(keys, fits_broadcast(keys, BROADCAST_KEY_LIMIT))
    return lambda rows: rows.join(shipped, keys.columns[0], "left_anti").select(*rows.columns)


def _distinct_ids(ids: DataFrame, column: str) -> DataFrame:
    return ids.select(F.col(column).cast("long").alias(column)).filter(F.col(column).isNotNull()).distinct()


def delete_patients(r: Registry, ids: DataFrame, with_scan_log: bool = False) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove children with their links, doses, beacons (and scan log rows).

    Guardians are kept and stock is not restored. Returns the report (one row
    per distinct id: found and the rows removed per table) and the new tables.
    """
    wanted = _distinct_ids(ids, "patient_id")
    found = wanted.join(r.patients.select("patient_id"), "patient_id", "left_semi")
    found = bounded_broadcast(found, fits_broadcast(wanted, BROADCAST_KEY_LIMIT))

    def removed(table: DataFrame, name: str) -> DataFrame:
        return table.join(found, "patient_id", "left_semi").groupBy("patient_id").agg(
            F.count(F.lit(1)).alias(name)
        )

    report = (
        wanted.join(found.withColumn("found", F.lit(True)), "patient_id", "left")
        .join(removed(r.guardianships, "relations_removed"), "patient_id", "left")
        .join(removed(r.doses, "doses_removed"), "patient_id", "left")
        .join(removed(r.beacons, "beacons_removed"), "patient_id", "left")
        .select(
            "patient_id",
            F.coalesce(F.col("found"), F.lit(False)).alias("found"),
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                for c in ("relations_removed", "doses_removed", "beacons_removed")
            ],
        )
    )
    tables = {
        name: getattr(r, name).join(found, "patient_id", "left_anti")
        for name in ("patients", "guardianships", "doses", "beacons")
    }
    if with_scan_log:
        tables["scan_log"] = r.scan_log.join(found, "patient_id", "left_anti")
    return report, tables


def delete_vaccines(r: Registry, ids: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove vaccines with their doses and schedule steps. Another vaccine
    with the same name is untouched. Returns the report and the new tables."""
    wanted = _distinct_ids(ids, "id_vaccine")
    found = wanted.join(r.vaccines.select("id_vaccine"), "id_vaccine", "left_semi")
    # Found ids are catalogue keys: bounded by the size-checked catalogue.
    found_b = bounded_broadcast(found.withColumnRenamed("id_vaccine", "vaccine_id"), table_fits(r, "vaccines"))

    def removed(table: DataFrame, name: str) -> DataFrame:
        return table.join(found_b, "vaccine_id", "left_semi").groupBy("vaccine_id").agg(
            F.count(F.lit(1)).alias(name)
        )

    report = (
        wanted.join(found.withColumn("found", F.lit(True)), "id_vaccine", "left")
        .join(removed(r.doses, "doses_removed").withColumnRenamed("vaccine_id", "id_vaccine"), "id_vaccine", "left")
        .join(removed(r.schedule_steps, "steps_removed").withColumnRenamed("vaccine_id", "id_vaccine"), "id_vaccine", "left")
        .select(
            "id_vaccine",
            F.coalesce(F.col("found"), F.lit(False)).alias("found"),
            F.coalesce(F.col("doses_removed"), F.lit(0)).cast("long").alias("doses_removed"),
            F.coalesce(F.col("steps_removed"), F.lit(0)).cast("long").alias("steps_removed"),
        )
    )
    tables = {
        "vaccines": r.vaccines.join(found, "id_vaccine", "left_anti"),
        "doses": r.doses.join(found_b, "vaccine_id", "left_anti"),
        "schedule_steps": r.schedule_steps.join(found_b, "vaccine_id", "left_anti"),
    }
    return report, tables


# The tables that name a child besides its own row.
CHILD_TABLES = {"guardianships": "relations_moved", "doses": "doses_moved", "beacons": "beacons_moved", "scan_log": "scans_moved"}


def merge_patients(r: Registry, merged: DataFrame) -> tuple[DataFrame, dict[str, Callable[[DataFrame], DataFrame]]]:
    """Merge children (patient_id) into others (kept_patient_id).

    Returns the rows moved for each merged child, and for each table how its rows
    change: every reference gets the kept id, the merged rows go, and a kept row's
    empty columns take the value of the lowest merged id that has one.
    """
    small = fits_broadcast(merged)
    moves = bounded_broadcast(merged.select("patient_id", "kept_patient_id"), small)
    report = merged.select("patient_id", "kept_patient_id")
    for name, count in CHILD_TABLES.items():
        moved = r.table(name).select("patient_id").join(moves, "patient_id").groupBy("patient_id").agg(F.count(F.lit(1)).alias(count))
        report = report.join(moved, "patient_id", "left").withColumn(count, F.coalesce(count, F.lit(0)))

    def moved_rows(rows: DataFrame) -> DataFrame:
        joined = rows.join(moves, "patient_id", "left").withColumn("patient_id", F.coalesce("kept_patient_id", "patient_id"))
        return joined.select(*rows.columns)

    columns = [c for c in r.patients.columns if c != "patient_id"]
    spare = r.patients.join(moves, "patient_id").groupBy("kept_patient_id").agg(
        *[F.expr(f"min_by({c}, patient_id) FILTER (WHERE {c} IS NOT NULL)").alias(f"_{c}") for c in columns]
    ).withColumnRenamed("kept_patient_id", "patient_id")

    def kept_children(rows: DataFrame) -> DataFrame:
        left = rows.join(moves.select("patient_id"), "patient_id", "left_anti").join(spare, "patient_id", "left")
        return left.select("patient_id", *[F.coalesce(c, f"_{c}").alias(c) for c in columns])

    return report, {"patients": kept_children, **dict.fromkeys(CHILD_TABLES, moved_rows)}
