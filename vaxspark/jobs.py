"""Ready-to-run jobs: each takes a session and a registry folder.

Every job opens the registry stored in ``data_dir`` (one Parquet dataset per
table) and returns the result DataFrame of one operator with the registry's
standard parameters. Jobs that must write (new table versions, stream sinks,
JSON exports) write under the session's shared work folder.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxspark.operators import appointments, changes, directory, dosing, integrity, planning, protection, publishing, quality, registration, reports, schedule
from vaxspark.plans import public_report as report_plan
from vaxspark.plans import replay, sql_functions
from vaxspark.session import new_work_dir
from vaxspark.sources import export, schemas
from vaxspark.sources.registry import load, table_path
from vaxspark.sources.store import VersionedRegistry
from vaxspark.streaming import doses as dose_stream
from vaxspark.streaming import forms, scans, zones

# Standard parameters: the day the registry is looked at, and the public
# report's date range (both ends included).
AS_OF = date(2025, 7, 1)
REPORT_FROM = date(2024, 1, 1)
REPORT_TO = date(2024, 12, 31)
MIN_GROUP = 10
# Standard search terms and list sizes of the directory pages.
NAME_TERM = "Hernández"
CARD_TERM = "enfermero"
SEARCH_TERM = "ana"
RECALL_LOT = "lt0625001"
# Measles stays in the air of a room for up to two hours.
EXPOSURE_MINUTES = 120
EXPOSURE_VACCINE = 7


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the standard report range."""
    return reports.report_kpis(load(spark, data_dir), REPORT_FROM, REPORT_TO, MIN_GROUP)


def dose_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay of every dose of the standard report range."""
    return reports.dose_delays(load(spark, data_dir), REPORT_FROM, REPORT_TO)


def report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend over the standard report range."""
    return reports.report_monthly(load(spark, data_dir), REPORT_FROM, REPORT_TO)


def report_vaccine_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top eight vaccines of the standard report range."""
    return reports.report_vaccine_share(load(spark, data_dir), REPORT_FROM, REPORT_TO, 8)


def report_zone_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published zone tiers of the standard report range."""
    return reports.report_zone_risk(load(spark, data_dir), REPORT_FROM, REPORT_TO, MIN_GROUP)


def zone_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time risk map."""
    return reports.zone_risk_map(load(spark, data_dir))


def zone_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier counts of the all-time risk map."""
    return reports.zone_risk_summary(load(spark, data_dir))


def dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard figures on the standard day."""
    return reports.dashboard_counts(load(spark, data_dir), AS_OF)


def application_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dose log figures on the standard day."""
    return reports.application_stats(load(spark, data_dir), AS_OF)


def zone_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly activity of published zones over the standard report range."""
    return reports.zone_monthly_activity(load(spark, data_dir), REPORT_FROM, REPORT_TO, MIN_GROUP)


def worker_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly doses per worker over all doses."""
    return reports.worker_monthly_activity(load(spark, data_dir))


def approx_zone_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct children per clinic over all doses."""
    return reports.approx_zone_reach(load(spark, data_dir))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct children per month over all doses."""
    return reports.approx_monthly_reach(load(spark, data_dir))


def dose_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay quantiles per vaccine over the standard report range."""
    return reports.dose_delay_quantiles(load(spark, data_dir), REPORT_FROM, REPORT_TO)


def dose_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule steps numbered within their vaccine."""
    return schedule.dose_sequence(load(spark, data_dir))


def vaccine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every started child-vaccine pair."""
    return schedule.vaccine_status(load(spark, data_dir))


def next_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments due on or after the standard day."""
    return schedule.next_appointments(load(spark, data_dir), AS_OF)


def overdue_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next doses that fell due before the standard day."""
    return schedule.overdue_doses(load(spark, data_dir), AS_OF)


def dose_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dose of a registered child with its labelled next date."""
    return schedule.dose_history(load(spark, data_dir))


def upcoming_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending doses after the standard day."""
    return schedule.upcoming_doses(load(spark, data_dir), AS_OF)


def application_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clinic's dose log."""
    return schedule.application_log(load(spark, data_dir))


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every child's doses, newest first."""
    return schedule.patient_history(load(spark, data_dir))


def missing_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrecorded schedule labels of every child and scheduled vaccine."""
    return schedule.missing_doses(load(spark, data_dir))


def schedule_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-child progress on the standard day."""
    return schedule.schedule_progress(load(spark, data_dir), AS_OF)


def patient_vaccine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every child with the vaccines received."""
    return schedule.patient_vaccine_summary(load(spark, data_dir))


def schedule_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The official schedule as displayed."""
    return schedule.schedule_listing(load(spark, data_dir))


def vaccine_completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion share per vaccine."""
    return schedule.vaccine_completion_rates(load(spark, data_dir))


def coverage_by_birth_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage per birth year and scheduled vaccine."""
    return schedule.coverage_by_birth_cohort(load(spark, data_dir))


def patient_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of every child on the standard day."""
    return directory.patient_ages(load(spark, data_dir), AS_OF)


def vaccine_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vaccine catalogue by name."""
    return directory.vaccine_catalog(load(spark, data_dir))


def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff directory by role and name."""
    return directory.staff_directory(load(spark, data_dir))


def name_or_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children matching the standard name term."""
    return directory.name_or_id_filter(load(spark, data_dir), NAME_TERM)


def text_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff cards matching the standard card term."""
    return directory.text_filter(load(spark, data_dir), CARD_TERM)


def patient_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient list with guardians."""
    return directory.patient_directory(load(spark, data_dir))


def patient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per child on the standard day."""
    return directory.patient_profile(load(spark, data_dir), AS_OF)


def recent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest directory rows."""
    return directory.recent_patients(load(spark, data_dir), AS_OF, 5)


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four vaccines with least stock."""
    return directory.low_stock(load(spark, data_dir), 4)


def entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every picker list at once: children newest first, and children,
    vaccines and staff by name (keyed by entity and id)."""
    r = load(spark, data_dir)
    lists = [directory.entity_index(r, entity) for entity in directory.ENTITIES]
    out = lists[0]
    for df in lists[1:]:
        out = out.unionByName(df)
    return out


def global_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search box results for the standard search term."""
    return directory.global_search(load(spark, data_dir), SEARCH_TERM, 5)


def staff_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count per role."""
    return directory.staff_by_role(load(spark, data_dir))


def guardian_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children and contact per guardian."""
    return directory.guardian_children(load(spark, data_dir))


def duplicate_dose_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses entered more than once."""
    return quality.duplicate_dose_entries(load(spark, data_dir))


def duplicate_patient_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children registered twice."""
    return quality.duplicate_patient_candidates(load(spark, data_dir))


def dose_date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses before birth or after the standard day."""
    return quality.dose_date_anomalies(load(spark, data_dir), AS_OF)


def lot_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dose of the standard recall lot."""
    return quality.lot_trace(load(spark, data_dir), RECALL_LOT)


def lot_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use of every vaccine lot."""
    return quality.lot_usage_summary(load(spark, data_dir))


def beacon_triple_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beacon lookup triples shared by several tags."""
    return quality.beacon_triple_conflicts(load(spark, data_dir))


def dose_eligibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dose request judged alone against the registry."""
    r = load(spark, data_dir)
    return dosing.check_eligibility(r, r.dose_requests)


def eligibility_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of dose requests by outcome."""
    r = load(spark, data_dir)
    return dosing.eligibility_reason_summary(r, r.dose_requests)


def dose_application_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every dose request in (request_date, request_id) order.

    Writes a new registry version under the work folder: accepted doses
    appended, stock reduced, and the outcome list; returns the outcomes.
    """
    store = VersionedRegistry.create(spark, new_work_dir(spark, "dose_application_batch"), data_dir)
    r = store.read()
    outcomes = dosing.apply_doses(r, r.dose_requests).checkpoint(eager=True)
    accepted = outcomes.filter(F.col("status") == "accepted")
    new_doses = dosing.new_dose_rows(r, outcomes, [F.col("seq_key")])
    store.commit(
        1,
        replace={
            "vaccines": dosing.update_inventory(r.vaccines, accepted),
            "dose_outcomes": outcomes.select(*dosing.OUTCOME_COLUMNS),
        },
        append={"doses": new_doses},
    )
    return store.read_extra("dose_outcomes")


def patient_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove re-registered children: every duplicate registration except the
    lowest id, with their links, doses, beacons and scan log rows, as one new
    registry version. Returns the per-id report."""
    store = VersionedRegistry.create(spark, new_work_dir(spark, "patient_deletion"), data_dir)
    r = store.read()
    dupes = quality.duplicate_patient_candidates(r).select(F.explode(F.slice("patient_ids", 2, 1 << 30)).alias("patient_id")).checkpoint()
    report, _ = changes.delete_patients(r, dupes)
    report = report.checkpoint(eager=True)
    gone = report.where("found").select("patient_id")
    names = [name for name in ("patients", *changes.CHILD_TABLES) if name in store.manifest()["tables"]]
    store.commit(1, replace={"patient_deletion_report": report}, rewrite={name: (gone, changes.without(gone)) for name in names})
    return store.read_extra("patient_deletion_report")


def vaccine_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire catalogue vaccines that have no schedule steps, with their doses
    and steps, as one new registry version. Returns the per-id report."""
    store = VersionedRegistry.create(spark, new_work_dir(spark, "vaccine_deletion"), data_dir)
    r = store.read()
    unscheduled = r.vaccines.join(
        r.schedule_steps.select(F.col("vaccine_id").alias("id_vaccine")), "id_vaccine", "left_anti"
    ).select("id_vaccine")
    report, _ = changes.delete_vaccines(r, unscheduled)
    report = report.checkpoint(eager=True)
    gone = report.where("found").select("id_vaccine")
    keys = {"vaccines": gone, **dict.fromkeys(("doses", "schedule_steps"), gone.withColumnRenamed("id_vaccine", "vaccine_id"))}
    store.commit(1, replace={"vaccine_deletion_report": report}, rewrite={name: (k, changes.without(k)) for name, k in keys.items()})
    return store.read_extra("vaccine_deletion_report")


def patient_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge children registered twice into their first registration, as one
    registry version. Returns the rows moved for each merged child."""
    store = VersionedRegistry.create(spark, new_work_dir(spark, "patient_merge"), data_dir)
    r = store.read()
    groups = quality.duplicate_patient_candidates(r)
    merged = groups.select(F.explode("patient_ids").alias("patient_id"), "kept_patient_id").where("patient_id <> kept_patient_id").checkpoint()
    report, change = changes.merge_patients(r, merged)
    gone = merged.select("patient_id")
    keys = {name: gone for name in change} | {"patients": gone.union(merged.select("kept_patient_id"))}
    store.commit(1, replace={"patient_merge_report": report}, rewrite={name: (keys[name], change[name]) for name in change})
    return store.read_extra("patient_merge_report")


def registry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every table with its declared schema, write it typed, and write
    and return the list of constraint violations."""
    r = load(spark, data_dir)
    out = new_work_dir(spark, "registry_ingest")
    for name in schemas.REGISTRY:
        getattr(r, name).write.mode("overwrite").parquet(table_path(out, name))
    typed = load(spark, out)
    violations_path = f"{out}/_violations"
    integrity.check_constraints(typed).write.mode("overwrite").parquet(violations_path)
    return spark.read.parquet(violations_path)


def result_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dose table as JSON lines (one object per row, NULLs kept), written
    as a JSON-lines folder; returns record_id and line."""
    doses = load(spark, data_dir).doses
    lines = doses.select("record_id", export.json_line(doses).alias("line"))
    export.write_json_lines(lines, new_work_dir(spark, "result_json_export"))
    return lines


def registry_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load every registry table into an empty registry and commit it,
    then load the same rows again: every key is inserted once, the second pass
    finds them existing. Returns the actions per table and pass."""
    r = load(spark, data_dir)
    store = VersionedRegistry.create(spark, new_work_dir(spark, "registry_bulk_load"), data_dir)
    summaries, loaded = [], {}
    for pass_no in (1, 2):
        for name in schemas.REGISTRY:
            rows = getattr(r, name)
            target = rows.limit(0) if pass_no == 1 else getattr(store.read(), name)
            loaded[name], actions = changes.insert_missing(target, rows, schemas.KEYS[name], [F.col(schemas.KEYS[name])])
            summaries.append(
                actions.groupBy("action").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table"), F.lit(pass_no).alias("pass"), "action", "rows")
            )
        if pass_no == 1:
            store.commit(1, replace=loaded)
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def scan_resolution_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sightings of ``data_dir`` through scan resolution into a
    scan log table; returns the log."""
    work = new_work_dir(spark, "scan_resolution_stream")
    _run(scans.start_scan_resolution(
        load(spark, data_dir), data_dir, f"{work}/scan_log", f"{work}/_checkpoint",
        file_glob="scan_events.parquet",
    ))
    return spark.read.schema(schemas.RESOLVED_SCANS).parquet(f"{work}/scan_log")


def scan_daily_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily resolved sightings per place."""
    r = load(spark, data_dir)
    return scans.scan_daily_by_place(r, r.scan_events)


def live_zone_risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the doses of ``data_dir`` through the live risk map; returns
    the last published map."""
    work = new_work_dir(spark, "live_zone_risk_stream")
    _run(zones.start_zone_map(spark, data_dir, f"{work}/map", f"{work}/_checkpoint", file_glob="doses.parquet"))
    return zones.latest_map(spark, f"{work}/map")


def form_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the form submissions of ``data_dir`` into the routed table;
    returns one row per submission with its route."""
    work = new_work_dir(spark, "form_intake_stream")
    _run(forms.start_form_intake(
        spark, data_dir, f"{work}/routed", f"{work}/_checkpoint", file_glob="form_submissions.parquet"
    ))
    return forms.read_routed(spark, f"{work}/routed").select(
        "submission_id", "form", "received_at", "valid_json", "route"
    )


def dose_application_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dose requests of ``data_dir`` through continuous dose
    application; returns every outcome."""
    work = new_work_dir(spark, "dose_application_stream")
    store = VersionedRegistry.create(spark, f"{work}/registry", data_dir)
    _run(dose_stream.start_dose_stream(spark, store, data_dir, f"{work}/_checkpoint", file_glob="dose_requests.parquet"))
    return dose_stream.outcomes(store)


def _register(spark: SparkSession, data_dir: str, purpose: str, run) -> DataFrame:
    """Run one registration over the form submissions of ``data_dir`` and
    commit its appended rows, replaced tables and rejects as one version."""
    store = VersionedRegistry.create(spark, new_work_dir(spark, purpose), data_dir)
    r = store.read()
    outcomes, append, replace = run(r)
    outcomes = outcomes.checkpoint(eager=True)
    append = {name: rows.drop("submission_id") for name, rows in append.items()}
    store.commit(1, replace={**replace, f"{purpose}_outcomes": outcomes}, append=append)
    return store.read_extra(f"{purpose}_outcomes")


def registry_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every form, dose request and sighting to one registry in order of
    arrival, and commit all tables as one version. Returns each item's outcome."""
    store = VersionedRegistry.create(spark, new_work_dir(spark, "registry_replay"), data_dir)
    outcomes, append, replace = replay.replay(store.read())
    store.commit(1, replace={**replace, "replay_outcomes": outcomes}, append=append)
    return store.read_extra("replay_outcomes")


def vaccine_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate vaccine forms and add the accepted ones to the catalogue."""
    def run(r):
        outcomes, rows = registration.register_vaccines(r, r.form_submissions)
        return outcomes, {"vaccines": rows}, {}
    return _register(spark, data_dir, "vaccine_registration", run)


def staff_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staff forms and add the accepted workers."""
    def run(r):
        outcomes, rows = registration.register_staff(r, r.form_submissions)
        return outcomes, {"staff": rows}, {}
    return _register(spark, data_dir, "staff_registration", run)


def beacon_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate beacon forms and register the accepted tags."""
    def run(r):
        outcomes, rows = registration.register_beacons(r, r.form_submissions)
        return outcomes, {"beacons": rows}, {}
    return _register(spark, data_dir, "beacon_registration", run)


def patient_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate child forms; create children, guardians and links."""
    def run(r):
        out = registration.register_patients(r, r.form_submissions)
        append = {k: out[k] for k in ("patients", "guardians", "guardianships")}
        return out["outcomes"], append, {"patient_registration_rejects": out["rejected"]}
    return _register(spark, data_dir, "patient_registration", run)


def dose_back_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge back-entry dose forms in order, record accepted doses and
    reduce stock."""
    def run(r):
        out = registration.record_doses(r, r.form_submissions)
        return out["outcomes"], {"doses": out["doses"]}, {
            "vaccines": out["vaccines"], "dose_back_entry_rejects": out["rejected"]}
    return _register(spark, data_dir, "dose_back_entry", run)


def public_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The public report for the standard range, also written as one JSON
    document under the work folder."""
    r = load(spark, data_dir)
    doc = report_plan.public_report(r, AS_OF, REPORT_FROM.isoformat(), REPORT_TO.isoformat(), MIN_GROUP)
    doc = doc.checkpoint(eager=True)
    export.write_json_lines(report_plan.report_json(doc), new_work_dir(spark, "public_report"))
    return doc


def registry_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the registry's SQL table functions and call each from SQL: the
    reports for the standard range, the others for every child. A row has the
    function's name and its columns; those of other functions are null."""
    report = f"(DATE '{REPORT_FROM.isoformat()}', DATE '{REPORT_TO.isoformat()}', {MIN_GROUP})"
    # Doses can name children without a record.
    children = "(SELECT patient_id FROM patients UNION SELECT patient_id FROM doses)"
    out = None
    for name in sql_functions.register(spark, load(spark, data_dir)):
        if name.startswith("report_"):
            call = f"{name}{report} f"
        else:
            day = f", DATE '{AS_OF.isoformat()}'" if name == "next_appointments" else ""
            call = f"{children} p, LATERAL {name}(p.patient_id{day}) f"
        rows = spark.sql(f"SELECT '{name}' AS function, f.* FROM {call}")
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out


def appointment_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments of the week from the standard day with guardian contact."""
    return schedule.appointment_reminders(load(spark, data_dir), AS_OF, 7)


def scan_presence_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time each child is seen per place and day."""
    r = load(spark, data_dir)
    return scans.scan_presence_daily(r, r.scan_events)


def zone_overdue_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue pairs and children per clinic on the standard day."""
    return schedule.zone_overdue_burden(load(spark, data_dir), AS_OF)


def guardian_contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guardians without a usable phone."""
    return directory.guardian_contact_quality(load(spark, data_dir))


def cohort_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each birth cohort dosed within 30 days of each step's ideal
    age, for steps due by the standard day."""
    return reports.cohort_timeliness(load(spark, data_dir), AS_OF, 30)


def vaccination_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every child's vaccination card on the standard day."""
    return planning.vaccination_cards(load(spark, data_dir), AS_OF)


def vaccine_demand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doses falling due in the 12 months from the standard day, and the stock left."""
    return planning.vaccine_demand_plan(load(spark, data_dir), AS_OF, 12)


def missed_vaccination_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits on which a due dose was not given."""
    return planning.missed_vaccination_visits(load(spark, data_dir))


def dose_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded dose with whether it counts and why not."""
    return protection.dose_validity_audit(load(spark, data_dir))


def coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of children up to date per vaccine and month of the standard range."""
    return protection.coverage_trend(load(spark, data_dir), REPORT_FROM, REPORT_TO)


def exposure_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children who shared a place with one who never had the vaccine. These stand
    in for contagious children, whom the registry doesn't list."""
    r = load(spark, data_dir)
    unprotected = r.patients.join(r.doses.where(F.col("vaccine_id") == EXPOSURE_VACCINE), "patient_id", "left_anti")
    return protection.exposure_contacts(r, unprotected, REPORT_FROM, REPORT_TO, EXPOSURE_MINUTES, EXPOSURE_VACCINE)


def family_visit_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per family for the 180 days from the standard day; doses possible
    within four weeks share one."""
    return appointments.family_visit_plan(load(spark, data_dir), AS_OF, AS_OF + timedelta(days=180), 28)


def missed_appointment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each appointment open on the standard day is to be missed."""
    return appointments.missed_appointment_risk(load(spark, data_dir), AS_OF)


def public_dose_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishable dose counts of the three years up to the end of the standard range."""
    return publishing.public_dose_cube(load(spark, data_dir), REPORT_TO.replace(year=REPORT_TO.year - 3) + timedelta(days=1), REPORT_TO, MIN_GROUP)
