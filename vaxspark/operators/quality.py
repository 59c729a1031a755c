"""Data-quality checks over the registry: repeated entries, impossible
dates, lot recalls and ambiguous beacon lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxspark.functions.columns import lit_date, squeeze_ws, strip_ws
from vaxspark.functions.plan import in_parts
from vaxspark.sources.registry import Registry


def _repeated(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs at least twice (NULL equal to NULL).

    Repeats are rare, so the keys are first counted with a plain aggregation
    and only the repeated ones are kept; member lists are then built for
    those groups alone instead of for every row of the table.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).drop("_n")
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(counts[k])
        cond = c if cond is None else cond & c
    return df.join(counts, cond, "left_semi")


def duplicate_dose_entries(r: Registry) -> DataFrame:
    """Doses entered more than once: same child, vaccine, date and label
    (NULL label equal to NULL) under different record ids."""
    keys = ["patient_id", "vaccine_id", "applied_date", "dose_applied"]
    doses = r.doses.filter(F.col("patient_id").isNotNull() & F.col("vaccine_id").isNotNull())
    groups = (
        _repeated(doses, keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("record_id")).alias("record_ids"),
        )
    )
    return groups.select(*keys, "copies", "record_ids", F.col("record_ids")[0].alias("kept_record_id"))


def normalise_name(col):
    """Lower-cased name with Unicode white space stripped and inner runs
    squeezed to one space; accents are kept."""
    return F.lower(squeeze_ws(col))


def duplicate_patient_candidates(r: Registry) -> DataFrame:
    """Children registered twice: equal normalised names and birth date."""
    norm = r.patients.select(
        normalise_name(F.col("first_name")).alias("first_name_norm"),
        normalise_name(F.col("last_name")).alias("last_name_norm"),
        "birth_date", "patient_id",
    )
    keys = ["first_name_norm", "last_name_norm", "birth_date"]
    groups = (
        _repeated(norm, keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("patient_id")).alias("patient_ids"),
        )
    )
    return groups.select(
        "first_name_norm", "last_name_norm", "birth_date", "copies", "patient_ids",
        F.col("patient_ids")[0].alias("kept_patient_id"),
    )


def dose_date_anomalies(r: Registry, as_of: date) -> DataFrame:
    """Doses given before the child's birth, or dated after ``as_of``."""
    day = lit_date(as_of)
    rows = r.doses.select("record_id", "patient_id", "applied_date").join(
        r.patients.select("patient_id", "birth_date"), "patient_id"
    )
    before = F.col("applied_date") < F.col("birth_date")
    future = F.col("applied_date") > day
    return rows.filter(before | future).select(
        "record_id", "patient_id", "applied_date", "birth_date",
        F.when(before, "before_birth").otherwise("future").alias("anomaly"),
        F.when(before, F.datediff(F.col("birth_date"), F.col("applied_date")))
        .otherwise(F.datediff(F.col("applied_date"), day))
        .cast("int")
        .alias("days_off"),
    )


def lot_trace(r: Registry, lot: str | None) -> DataFrame:
    """Every dose given from a lot (trimmed, case-insensitive), with child,
    date and clinic, for recalls."""
    wanted = (lot or "").strip().lower()
    doses = r.doses.select(
        "record_id", "patient_id", "vaccine_id", "lot_number", "applied_date", "clinic_location"
    )
    if not wanted:
        doses = doses.filter(F.lit(False))
    else:
        doses = doses.filter(F.lower(strip_ws(F.col("lot_number"))) == F.lit(wanted))
    names = r.patients.select("patient_id", "first_name", "last_name")
    return doses.join(names, "patient_id", "left").select(
        "record_id", "patient_id", "first_name", "last_name", "vaccine_id", "lot_number",
        "applied_date", "clinic_location",
    )


def lot_usage_summary(r: Registry) -> DataFrame:
    """Per vaccine and lot (exact text): doses, children, first and last
    use, and distinct non-empty clinics."""
    clinic = F.col("clinic_location")
    used = r.doses.select("vaccine_id", "lot_number", "patient_id", "applied_date", "clinic_location").where("vaccine_id is not null and lot_number is not null")
    return (
        in_parts(r, "doses", used, "vaccine_id", "lot_number", "patient_id")
        .groupBy("vaccine_id", "lot_number")
        .agg(
            F.count(F.lit(1)).alias("doses_applied"),
            F.count_distinct("patient_id").alias("unique_patients"),
            F.min("applied_date").alias("first_date"),
            F.max("applied_date").alias("last_date"),
            F.count_distinct(F.when(clinic != "", clinic)).alias("clinics"),
        )
    )


def beacon_triple_conflicts(r: Registry) -> DataFrame:
    """Lookup triples shared by several tags: which tag scans resolve to
    (the lowest id) and which children it shadows."""
    b = r.beacons.filter(F.col("uuid").isNotNull() & F.col("major").isNotNull() & F.col("minor").isNotNull())
    groups = (
        _repeated(b, ["uuid", "major", "minor"])
        .groupBy("uuid", "major", "minor")
        .agg(
            F.count(F.lit(1)).alias("tags"),
            F.array_sort(F.collect_list("id_beacon")).alias("beacon_ids"),
            F.min("id_beacon").alias("resolving_beacon"),
            F.min_by("patient_id", "id_beacon").alias("resolving_patient"),
            F.collect_list(F.struct("id_beacon", "patient_id")).alias("_members"),
        )
        .filter(F.col("tags") >= 2)
    )
    others = F.filter(
        F.col("_members"),
        lambda m: (m["id_beacon"] != F.col("resolving_beacon"))
        & m["patient_id"].isNotNull()
        & (F.col("resolving_patient").isNull() | (m["patient_id"] != F.col("resolving_patient"))),
    )
    return groups.select(
        "uuid", "major", "minor", "tags", "beacon_ids", "resolving_beacon", "resolving_patient",
        F.array_sort(F.array_distinct(F.transform(others, lambda m: m["patient_id"]))).alias("shadowed_patients"),
    )
