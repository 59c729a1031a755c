"""Declared schemas of the registry tables and of the raw input streams.

Tables are always read with these schemas, never inferred, so a file with a
missing column reads as NULLs and a file with a wrong type fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

PATIENTS = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("blood_type", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("nfc_token", T.StringType()),
    T.StructField("allergies", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

GUARDIANS = T.StructType([
    T.StructField("guardian_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("curp", T.StringType()),
    T.StructField("number", T.LongType()),
    T.StructField("mail", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("estado_civil", T.StringType()),
    T.StructField("notes", T.StringType()),
])

GUARDIANSHIPS = T.StructType([
    T.StructField("relation_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("guardian_id", T.LongType()),
])

STAFF = T.StructType([
    T.StructField("worker_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("mail", T.StringType()),
    T.StructField("curp", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("created_at", T.TimestampType()),
])

VACCINES = T.StructType([
    T.StructField("id_vaccine", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("inventory", T.IntegerType()),
    T.StructField("manufacturer", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("min_age_months", T.IntegerType()),
    T.StructField("max_age_months", T.IntegerType()),
])

SCHEDULE_STEPS = T.StructType([
    T.StructField("id_scheme", T.LongType()),
    T.StructField("vaccine_id", T.LongType()),
    T.StructField("dose_number", T.StringType()),
    T.StructField("ideal_age_months", T.IntegerType()),
    T.StructField("min_interval_days", T.IntegerType()),
])

DOSES = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("vaccine_id", T.LongType()),
    T.StructField("worker_id", T.LongType()),
    T.StructField("applied_date", T.DateType()),
    T.StructField("dose_applied", T.StringType()),
    T.StructField("lot_number", T.StringType()),
    T.StructField("clinic_location", T.StringType()),
])

BEACONS = T.StructType([
    T.StructField("id_beacon", T.LongType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("major", T.IntegerType()),
    T.StructField("minor", T.IntegerType()),
    T.StructField("lugar", T.StringType()),
    T.StructField("estado", T.StringType()),
    T.StructField("patient_id", T.LongType()),
])

SCAN_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("major", T.IntegerType()),
    T.StructField("minor", T.IntegerType()),
    T.StructField("rssi", T.IntegerType()),
    T.StructField("scanned_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_device", T.StringType()),
])

# What scan resolution writes: one row per sighting.
RESOLVED_SCANS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("major", T.IntegerType()),
    T.StructField("minor", T.IntegerType()),
    T.StructField("rssi", T.IntegerType()),
    T.StructField("scanned_at", T.TimestampType()),
    T.StructField("source_device", T.StringType()),
])

DOSE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("vaccine_id", T.LongType()),
    T.StructField("worker_id", T.LongType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
])

FORM_SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("form", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Sightings stored with their child.
SCAN_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("major", T.IntegerType()),
    T.StructField("minor", T.IntegerType()),
    T.StructField("rssi", T.IntegerType()),
    T.StructField("scanned_at", T.TimestampType()),
    T.StructField("source_device", T.StringType()),
])

# Registry tables, in the order they are loaded and checked.
REGISTRY = {
    "patients": PATIENTS,
    "guardians": GUARDIANS,
    "guardianships": GUARDIANSHIPS,
    "staff": STAFF,
    "vaccines": VACCINES,
    "schedule_steps": SCHEDULE_STEPS,
    "doses": DOSES,
    "beacons": BEACONS,
}

# Raw inputs the registry receives as streams.
STREAMS = {
    "scan_events": SCAN_EVENTS,
    "dose_requests": DOSE_REQUESTS,
    "form_submissions": FORM_SUBMISSIONS,
}

ALL = {**REGISTRY, **STREAMS, "scan_log": SCAN_LOG}

# Primary key of every registry table (its first column).
KEYS = {name: schema.fields[0].name for name, schema in ALL.items()}
