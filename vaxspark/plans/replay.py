"""All inputs of a registry applied in order of arrival to one shared state.

Forms, dose requests and beacon sightings arrive mixed. Each must see what the
earlier ones changed: a dose can name a child registered a minute before, two
requests share a vaccine's stock, a sighting finds a tag added that morning.
Handling them singly gives the right result but uses one machine.

Here every item gets its place in the order of arrival (received_at, then
source, then id), and the registry is settled kind by kind, as changes flow in
one direction only:

1. children with their guardians, staff and vaccines depend on their own kind;
2. tags need a child registered before them;
3. doses, from forms and requests alike, need a child, a vaccine and a worker
   known by then, and share the dose counts of each child and vaccine and the
   stock of each vaccine;
4. sightings need a tag and its child known by then.

A row created on the way carries the place of the item that created it, so
"known by then" is a comparison inside an ordinary join. No group of items is
ever handled by one task. All tables change in one version of the registry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxspark.functions.columns import raw_completed_months
from vaxspark.functions.plan import bounded_broadcast, group_rank, table_fits, with_sequence
from vaxspark.operators import dosing, registration
from vaxspark.session import new_work_dir
from vaxspark.sources.registry import Registry
from vaxspark.streaming.forms import QUARANTINE, ROUTES, classify
from vaxspark.streaming.scans import LOOKUP_ROW_LIMIT, UNKNOWN_DEVICE

# The inputs in the order of their names, with the column that identifies an item.
SOURCES = {"dose_requests": "request_id", "form_submissions": "submission_id", "scan_events": "event_id"}
# What an accepted item of each kind creates: the table and its key.
CREATES = {
    "patient": ("patients", "patient_id"), "dose_entry": ("doses", "record_id"), "dose_request": ("doses", "record_id"),
    "beacon": ("beacons", "id_beacon"), "staff": ("staff", "worker_id"), "vaccine": ("vaccines", "id_vaccine"), "scan": ("scan_log", "log_id"),
}


def _since(stored: DataFrame, created: DataFrame) -> DataFrame:
    """Stored and created rows, the latter with the place of their item as ``since``."""
    always = stored.withColumn("since", F.lit(-1).cast("long"))
    return always.unionByName(created.withColumnRenamed("submission_id", "since").select(*always.columns))


def _stored(rows: DataFrame) -> DataFrame:
    """Rows written once to the shared work folder. Unlike a checkpoint the files
    are compressed, and later steps read only the columns that they need."""
    path = new_work_dir(rows.sparkSession, "replay_steps")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _by_then(since: str) -> Column:
    return F.coalesce(F.col(since) < F.col("place"), F.lit(False))


def _doses(r: Registry, forms: DataFrame, asked: DataFrame, children: DataFrame, staff: DataFrame, vaccines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of back entries and requests in one order, and the accepted doses."""
    _, entries = registration.parse_dose_entries(forms)
    own = F.when(F.col("_missing"), "missing_field").when(F.col("applied_date").isNull(), "invalid_date")
    entries = entries.where("valid_json").select(
        F.col("submission_id").alias("place"), "patient_id", "vaccine_id", "worker_id", "_has_worker", F.col("applied_date").alias("request_date"),
        "lot_number", "clinic_location", own.alias("own_reason"), F.lit(False).alias("timed"),
    )
    details = entries.select("place", "lot_number", "clinic_location")
    entries = entries.drop("lot_number", "clinic_location")
    absent = F.coalesce(F.col("patient_id"), F.lit(0)) == 0
    absent = absent | (F.coalesce(F.col("vaccine_id"), F.lit(0)) == 0)
    requests = asked.select(
        "place", "patient_id", "vaccine_id", "worker_id", F.col("worker_id").isNotNull().alias("_has_worker"), "request_date",
        F.when(absent, "missing_field").alias("own_reason"), F.lit(True).alias("timed"),
    )
    small = table_fits(r, "vaccines")
    steps = bounded_broadcast(r.schedule_steps.groupBy("vaccine_id").agg(F.count(F.lit(1)).alias("steps")), table_fits(r, "schedule_steps"))
    stock = vaccines.select(F.col("id_vaccine").alias("vaccine_id"), F.col("inventory").alias("stock"), "min_age_months", "max_age_months", F.col("since").alias("v_since"))
    given = (
        entries.unionByName(requests)
        .join(children.select("patient_id", "birth_date", F.col("since").alias("p_since")), "patient_id", "left")
        .join(stock if not small else F.broadcast(stock), "vaccine_id", "left")
        .join(steps, "vaccine_id", "left")
        .join(staff.select("worker_id", F.col("since").alias("w_since")), "worker_id", "left")
    )
    reason = F.coalesce("own_reason", F.when(~_by_then("p_since"), "unknown_patient").when(~_by_then("v_since"), "unknown_vaccine"))
    context = given.select(
        F.col("place").alias("request_id"), "patient_id", "vaccine_id", "worker_id", "request_date", reason.alias("static_reason"),
        "stock", "min_age_months", "max_age_months", F.coalesce("steps", F.lit(0)).alias("steps"),
        raw_completed_months(F.col("request_date"), F.col("birth_date")).alias("age_months"),
        (~F.col("_has_worker") | _by_then("w_since")).alias("worker_ok"), "timed", "place",
    )
    # Read for the outcomes, the new doses and the stock.
    judged = _stored(dosing.judge_in_order(r, context, ("place",)).select(
        F.col("request_id").alias("place"), "reason", "patient_id", "vaccine_id", "worker_id", "request_date", "dose_label",
    ))
    return judged.select("place", "reason"), judged.where("reason is null").join(details, "place", "left")


def _sightings(r: Registry, events: DataFrame, children: DataFrame, beacons: DataFrame) -> DataFrame:
    """Every sighting with its outcome. Of the tags with one address the first
    counts; tags added later have higher ids."""
    address = ["uuid", "major", "minor"]
    first = beacons.dropna(subset=address).groupBy(*address).agg(F.min_by(F.struct("patient_id", "since"), "id_beacon").alias("tag"))
    tags = first.select(*address, F.col("tag.patient_id").alias("patient_id"), F.col("tag.since").alias("b_since"))
    tags = tags.join(children.select("patient_id", F.col("since").alias("p_since")), "patient_id", "left")
    found = events.join(bounded_broadcast(tags, table_fits(r, "beacons", LOOKUP_ROW_LIMIT) and table_fits(r, "form_submissions", LOOKUP_ROW_LIMIT)), address, "left")
    return found.withColumn("reason", F.when(~_by_then("b_since"), "unknown_beacon").when(~_by_then("p_since"), "unknown_patient"))


def replay(r: Registry) -> tuple[DataFrame, dict[str, DataFrame], dict[str, DataFrame]]:
    """Apply all inputs of a registry. Returns one outcome for each item (source,
    item_id, status, reason, created_id), the rows to append by table, and the
    tables to replace."""
    once = {name: r.table(name).dropDuplicates([key]) for name, key in SOURCES.items()}
    arrivals = reduce(DataFrame.unionByName, [once[name].select(F.lit(name).alias("source"), F.col(key).alias("item_id"), "received_at") for name, key in SOURCES.items()])
    placed = _stored(with_sequence(arrivals, [F.col("received_at"), F.col("source"), F.col("item_id")], "place").select("source", "item_id", "place"))
    items = {name: once[name].join(placed.where(F.col("source") == name).select(F.col("item_id").alias(key), "place"), key) for name, key in SOURCES.items()}

    forms = _stored(classify(items["form_submissions"].withColumn("submission_id", F.col("place"))))
    kids = registration.register_patients(r, forms)
    staff_outcomes, new_staff = registration.register_staff(r, forms)
    vaccine_outcomes, new_vaccines = registration.register_vaccines(r, forms)
    children, staff, vaccines = _since(r.patients, kids["patients"]), _since(r.staff, new_staff), _since(r.vaccines, new_vaccines)
    beacon_outcomes, new_beacons = registration.register_beacons(r, forms, children)
    dose_outcomes, doses = _doses(r, forms, items["dose_requests"], children, staff, vaccines)
    seen = _stored(_sightings(r, items["scan_events"], children, _since(r.beacons, new_beacons)))

    by_kind = {"patient": kids["outcomes"], "staff": staff_outcomes, "vaccine": vaccine_outcomes, "beacon": beacon_outcomes}
    judged = [o.select(F.col("submission_id").alias("place"), "reason") for o in by_kind.values()]
    judged = reduce(DataFrame.unionByName, [*judged, dose_outcomes, seen.select("place", "reason")]).withColumn("judged", F.lit(True))
    quarantined = forms.where(F.col("route") == QUARANTINE).select(F.col("submission_id").alias("place"), F.when(F.col("valid_json"), "unknown_form").otherwise("invalid_json").alias("held_back"))
    kinds = forms.select(F.col("submission_id").alias("place"), F.when(F.col("form").isin(list(ROUTES)), F.col("form")).alias("form"))
    kind = F.when(F.col("source") == "dose_requests", "dose_request").when(F.col("source") == "scan_events", "scan").otherwise(F.col("form"))
    table = reduce(lambda found, k: found.when(F.col("kind") == k, CREATES[k][0]), CREATES, F.when(F.lit(False), ""))
    outcomes = _stored(
        placed.join(kinds, "place", "left").join(quarantined, "place", "left").join(judged, "place", "left")
        .select("source", "item_id", "place", F.coalesce("held_back", "reason").alias("reason"), kind.alias("kind")).withColumn("table", table)
    )

    # New ids go on after the greatest one, by table and order of arrival.
    accepted = group_rank(outcomes.where("reason is null").select("place", "table"), ["table"], [F.col("place")], "rank")
    greatest = {name: r.table(name).agg(F.max(key)).first()[0] or 0 for name, key in set(CREATES.values())}
    start = reduce(lambda found, name: found.when(F.col("table") == name, F.lit(greatest[name])), greatest, F.when(F.lit(False), F.lit(0)))
    created = _stored(accepted.select("place", (start + F.col("rank") + 1).cast("long").alias("created_id")))
    result = outcomes.join(created, "place", "left").select(
        "source", "item_id", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"), "reason", "created_id",
    )
    new_doses = doses.join(created, "place").select(
        F.col("created_id").alias("record_id"), "patient_id", "vaccine_id", "worker_id", F.col("request_date").alias("applied_date"),
        F.col("dose_label").alias("dose_applied"), "lot_number", "clinic_location",
    )
    log = seen.where("reason is null").join(created, "place").withColumns({"log_id": F.col("created_id"), "source_device": F.coalesce("source_device", F.lit(UNKNOWN_DEVICE))})
    append = {
        "patients": kids["patients"], "guardians": kids["guardians"], "guardianships": kids["guardianships"],
        "staff": new_staff, "beacons": new_beacons, "doses": new_doses, "scan_log": log.select(*r.scan_log.columns),
    }
    stock = dosing.update_inventory(vaccines.drop("since"), doses)
    return result, {name: rows.drop("submission_id") for name, rows in append.items()}, {"vaccines": stock}
