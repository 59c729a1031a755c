"""Declared constraints of the registry, checked over whole tables.

Each table is scanned once for its row-level rules (required, length,
allowed values), which become an array of violations per row that is
exploded; uniqueness is one aggregation per column and foreign keys one
anti-join per reference. NULL passes allowed, unique and foreign rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxspark.sources import schemas
from vaxspark.sources.registry import Registry

# Columns that must not be NULL.
REQUIRED = {
    "patients": ["first_name", "last_name", "birth_date"],
    "vaccines": ["name"],
    "schedule_steps": ["dose_number", "ideal_age_months"],
    "doses": ["applied_date"],
}

# Maximum text length in characters.
LENGTHS = {
    "patients": {"first_name": 100, "last_name": 100, "blood_type": 3, "gender": 10, "nfc_token": 50},
    "guardians": {"name": 50, "lastname": 50, "curp": 18, "mail": 100, "address": 200, "estado_civil": 50},
    "staff": {"name": 50, "lastname": 100, "role": 20, "mail": 100, "curp": 18, "address": 250},
    "vaccines": {"name": 100, "manufacturer": 100},
    "schedule_steps": {"dose_number": 50},
    "doses": {"dose_applied": 50, "lot_number": 50, "clinic_location": 100},
    "beacons": {"uuid": 36, "lugar": 100, "estado": 10},
}

# Allowed values (exact case): blood types, genders, staff roles, beacon states.
BLOOD_TYPES = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]
GENDERS = ["Masculino", "Femenino"]
ROLES = ["Administrador", "Almacen", "Enfermero"]
BEACON_STATES = ["Online", "Offline"]
ALLOWED = {
    "patients": {"blood_type": BLOOD_TYPES, "gender": GENDERS},
    "staff": {"role": ROLES},
    "beacons": {"estado": BEACON_STATES},
}

# Columns whose non-NULL values must be unique.
UNIQUE = {"patients": ["nfc_token"], "guardians": ["curp"], "staff": ["mail"]}

# (table, column) -> (referenced table, referenced key)
FOREIGN = {
    ("guardianships", "patient_id"): ("patients", "patient_id"),
    ("guardianships", "guardian_id"): ("guardians", "guardian_id"),
    ("schedule_steps", "vaccine_id"): ("vaccines", "id_vaccine"),
    ("doses", "patient_id"): ("patients", "patient_id"),
    ("doses", "vaccine_id"): ("vaccines", "id_vaccine"),
    ("doses", "worker_id"): ("staff", "worker_id"),
    ("beacons", "patient_id"): ("patients", "patient_id"),
}


def _row_rules(table: str, df: DataFrame) -> DataFrame | None:
    checks = []
    for col in REQUIRED.get(table, []):
        checks.append(F.when(F.col(col).isNull(), F.struct(F.lit("required").alias("rule"), F.lit(col).alias("column"))))
    for col, limit in LENGTHS.get(table, {}).items():
        checks.append(
            F.when(F.char_length(F.col(col)) > limit, F.struct(F.lit("length").alias("rule"), F.lit(col).alias("column")))
        )
    for col, values in ALLOWED.get(table, {}).items():
        checks.append(
            F.when(
                F.col(col).isNotNull() & ~F.col(col).isin(values),
                F.struct(F.lit("allowed").alias("rule"), F.lit(col).alias("column")),
            )
        )
    if not checks:
        return None
    key = schemas.KEYS[table]
    found = df.select(F.col(key).cast("string").alias("row_key"), F.array(*checks).alias("_v"))
    return found.select(
        F.lit(table).alias("table"),
        F.explode(F.filter(F.col("_v"), lambda v: v.isNotNull())).alias("_one"),
        "row_key",
    ).select("table", F.col("_one.rule").alias("rule"), F.col("_one.column").alias("column"), "row_key")


def _unique_rule(table: str, df: DataFrame, col: str) -> DataFrame:
    key = schemas.KEYS[table]
    repeated = (
        df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    )
    return df.join(repeated.select(col), col, "left_semi").select(
        F.lit(table).alias("table"), F.lit("unique").alias("rule"), F.lit(col).alias("column"),
        F.col(key).cast("string").alias("row_key"),
    )


def _foreign_rule(r: Registry, table: str, col: str, target: str, target_key: str) -> DataFrame:
    key = schemas.KEYS[table]
    df = getattr(r, table)
    refs = getattr(r, target).select(F.col(target_key).alias(col))
    return df.filter(F.col(col).isNotNull()).join(refs, col, "left_anti").select(
        F.lit(table).alias("table"), F.lit("foreign").alias("rule"), F.lit(col).alias("column"),
        F.col(key).cast("string").alias("row_key"),
    )


def check_constraints(r: Registry) -> DataFrame:
    """Every violation of a declared rule: table, rule, column, row_key."""
    parts: list[DataFrame] = []
    for table in schemas.REGISTRY:
        df = getattr(r, table)
        rows = _row_rules(table, df)
        if rows is not None:
            parts.append(rows)
        for col in UNIQUE.get(table, []):
            parts.append(_unique_rule(table, df, col))
    for (table, col), (target, target_key) in FOREIGN.items():
        parts.append(_foreign_rule(r, table, col, target, target_key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
