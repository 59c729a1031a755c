"""Follow-up of every child: schedule steps, dose histories, next doses and
what is missing.

Three "next date" rules coexist, each kept where the registry uses it:

* by label (dose history, upcoming panel, progress): the step whose label
  equals this dose's label; its interval is added to this dose's date, and an
  interval of 0 or NULL gives no next date;
* by count, per dose (dose log): the step at position (pair's dose count + 1);
  its interval is added to this row's date, 0 or NULL gives none;
* by count, per pair (status, appointments, overdue list): the same step, its
  interval (NULL as 0) added to the pair's latest date.

Steps and vaccines are catalogue tables; they are broadcast after a row-count
check. Per-pair state is one aggregation shuffled on (patient_id, vaccine_id).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxspark.functions.columns import join_names, lit_date, percent, truncated_percent
from vaxspark.functions.plan import bounded_broadcast, group_rank, in_parts, table_fits
from vaxspark.sources.registry import Registry

APPOINTMENT_STATUS = "Cita programable/existente"


def dose_sequence(r: Registry) -> DataFrame:
    """Every step with its 1-based position within its vaccine, ordered by
    ideal age then id. Steps of unknown or NULL vaccines are numbered too."""
    order = Window.partitionBy("vaccine_id").orderBy("ideal_age_months", "id_scheme")
    return r.schedule_steps.select(
        "id_scheme", "vaccine_id", "dose_number", "ideal_age_months", "min_interval_days",
        F.row_number().over(order).cast("int").alias("step_position"),
    )


def _catalogue(r: Registry) -> tuple[bool, bool]:
    return table_fits(r, "schedule_steps"), table_fits(r, "vaccines")


def _vaccine_names(r: Registry, small: bool) -> DataFrame:
    return bounded_broadcast(
        r.vaccines.select(F.col("id_vaccine").alias("vaccine_id"), F.col("name").alias("vaccine_name")),
        small,
    )


def sequence_lookup(r: Registry) -> DataFrame:
    """Steps keyed by (vaccine, position), renamed for joining: seq_vaccine_id,
    seq_position, next_label, next_interval. Broadcast after the schedule's
    size check."""
    return bounded_broadcast(
        dose_sequence(r).select(
            F.col("vaccine_id").alias("seq_vaccine_id"),
            F.col("step_position").alias("seq_position"),
            F.col("dose_number").alias("next_label"),
            F.col("min_interval_days").alias("next_interval"),
        ),
        table_fits(r, "schedule_steps"),
    )


def _label_lookup(r: Registry, small: bool) -> DataFrame:
    """The lowest-id step per (vaccine, exact label)."""
    return bounded_broadcast(
        r.schedule_steps.groupBy("vaccine_id", "dose_number")
        .agg(F.min_by("min_interval_days", "id_scheme").alias("label_interval"))
        .select(
            F.col("vaccine_id").alias("label_vaccine_id"),
            F.col("dose_number").alias("label"),
            "label_interval",
        ),
        small,
    )


def _step_counts(r: Registry, small: bool) -> DataFrame:
    return bounded_broadcast(
        r.schedule_steps.groupBy("vaccine_id").agg(F.count(F.lit(1)).cast("int").alias("steps")), small
    )


def pair_state(doses: DataFrame) -> DataFrame:
    """Per started (patient, vaccine): dose count, latest date, the worker of
    the latest dose (by date then record id) and the sorted lot notes."""
    lot_note = F.when(F.col("lot_number").isNull(), F.lit("N/A")).otherwise(
        F.concat(F.lit("Lote: "), F.col("lot_number"))
    )
    return (
        doses.filter(F.col("patient_id").isNotNull() & F.col("vaccine_id").isNotNull())
        .groupBy("patient_id", "vaccine_id")
        .agg(
            F.count(F.lit(1)).alias("doses_applied"),
            F.max("applied_date").alias("last_date"),
            F.max_by("worker_id", F.struct("applied_date", "record_id")).alias("last_worker_id"),
            F.array_join(F.array_sort(F.collect_set(lot_note)), "; ").alias("lot_notes"),
        )
    )


def _with_next_step(pairs: DataFrame, seq: DataFrame, how: str) -> DataFrame:
    return pairs.join(
        seq,
        (F.col("vaccine_id") == F.col("seq_vaccine_id"))
        & (F.col("seq_position") == F.col("doses_applied") + 1),
        how,
    )


def vaccine_status(r: Registry) -> DataFrame:
    """For every started pair with a catalogued vaccine: doses so far, last
    date and clinician, next step's date (NULL interval as 0) and lots used."""
    steps_small, vaccines_small = _catalogue(r)
    pairs = pair_state(r.doses).join(_vaccine_names(r, vaccines_small), "vaccine_id")
    staff = r.staff.select(
        F.col("worker_id").alias("last_worker_id"),
        join_names(F.col("name"), F.col("lastname")).alias("_worker_name"),
    )
    joined = _with_next_step(pairs, sequence_lookup(r), "left").join(
        staff, "last_worker_id", "left"
    )
    next_date = F.when(
        F.col("seq_position").isNotNull(),
        F.date_add(F.col("last_date"), F.coalesce(F.col("next_interval"), F.lit(0))),
    )
    return joined.select(
        "patient_id", "vaccine_id", "vaccine_name", "doses_applied", "last_date",
        F.coalesce(F.col("_worker_name"), F.lit("")).alias("last_worker"),
        next_date.alias("next_date"),
        "lot_notes",
    )


def open_pairs(r: Registry) -> DataFrame:
    """Started, unfinished pairs of known children and vaccines with the next
    step and its due date (latest date plus interval, NULL as 0)."""
    steps_small, vaccines_small = _catalogue(r)
    doses = r.doses.select("patient_id", "vaccine_id", "applied_date", "worker_id", "record_id", "lot_number")
    pairs = (
        pair_state(doses)
        .join(r.patients.select("patient_id"), "patient_id", "left_semi")
        .join(_vaccine_names(r, vaccines_small), "vaccine_id")
    )
    opened = _with_next_step(pairs, sequence_lookup(r), "inner")
    return opened.withColumn(
        "due_date", F.date_add(F.col("last_date"), F.coalesce(F.col("next_interval"), F.lit(0)))
    )


def next_appointments(r: Registry, as_of: date) -> DataFrame:
    """Unfinished pairs whose next dose falls due on or after ``as_of``."""
    due = open_pairs(r).filter(F.col("due_date") >= lit_date(as_of))
    names = r.patients.select(
        "patient_id", join_names(F.col("first_name"), F.col("last_name")).alias("patient_name")
    )
    return due.join(names, "patient_id").select(
        "patient_id", "patient_name", "vaccine_id", "vaccine_name",
        F.col("next_label").alias("next_dose"),
        F.col("due_date").alias("appointment_date"),
        F.lit(APPOINTMENT_STATUS).alias("status"),
    )


def overdue_doses(r: Registry, as_of: date) -> DataFrame:
    """Unfinished pairs whose next dose fell due before ``as_of``."""
    day = lit_date(as_of)
    late = open_pairs(r).filter(F.col("due_date") < day)
    return late.select(
        "patient_id", "vaccine_id",
        F.col("next_label").alias("next_dose"),
        "due_date",
        F.datediff(day, F.col("due_date")).cast("int").alias("days_overdue"),
    )


def _clinician(prefix: str = "") -> Column:
    name = join_names(F.col("_staff_name"), F.col("_staff_lastname"))
    if prefix:
        name = F.concat(F.lit(prefix), name)
    return F.when(F.col("_staff_id").isNotNull(), name).otherwise(F.lit("N/A"))


def _staff_side(r: Registry) -> DataFrame:
    return r.staff.select(
        F.col("worker_id").alias("_staff_id"),
        F.col("name").alias("_staff_name"),
        F.col("lastname").alias("_staff_lastname"),
    )


def _dated_doses(r: Registry) -> DataFrame:
    """Every dose of a registered child with its vaccine and the next date
    implied by its own labelled step."""
    steps_small, vaccines_small = _catalogue(r)
    doses = r.doses.join(r.patients.select("patient_id"), "patient_id", "left_semi")
    joined = doses.join(_vaccine_names(r, vaccines_small), "vaccine_id", "left").join(
        _label_lookup(r, steps_small),
        (F.col("vaccine_id") == F.col("label_vaccine_id")) & (F.col("dose_applied") == F.col("label")),
        "left",
    )
    interval = F.col("label_interval")
    next_date = F.when(interval.isNotNull() & (interval != 0), F.date_add(F.col("applied_date"), interval))
    return joined.select(
        "record_id", "patient_id", "vaccine_id",
        F.coalesce(F.col("vaccine_name"), F.lit("Vacuna desconocida")).alias("vaccine_name"),
        "dose_applied", "applied_date", "worker_id", next_date.alias("next_date"),
    )


def dose_history(r: Registry) -> DataFrame:
    """Every dose of a registered child with vaccine, clinician and the next
    date implied by its own labelled step."""
    joined = _dated_doses(r).join(_staff_side(r), F.col("worker_id") == F.col("_staff_id"), "left")
    return joined.select(
        "record_id", "patient_id", "vaccine_id", "vaccine_name", "dose_applied", "applied_date",
        _clinician().alias("clinician"), "next_date",
    )


def upcoming_doses(r: Registry, as_of: date | None = None) -> DataFrame:
    """Dose history rows with a next date, strictly after ``as_of`` if given."""
    rows = _dated_doses(r).filter(F.col("next_date").isNotNull())
    if as_of is not None:
        rows = rows.filter(F.col("next_date") > lit_date(as_of))
    return rows.select("record_id", "patient_id", "vaccine_name", "dose_applied", "next_date")


def application_log(r: Registry) -> DataFrame:
    """The dose log: every dose of a known child and catalogued vaccine with
    clinician, lot and a next date by the pair's dose count."""
    steps_small, vaccines_small = _catalogue(r)
    names = r.patients.select(
        "patient_id", join_names(F.col("first_name"), F.col("last_name")).alias("patient_name")
    )
    doses = r.doses.join(_vaccine_names(r, vaccines_small), "vaccine_id").join(names, "patient_id")
    # Dose count per pair as an aggregation joined back (not a window), so a
    # pair with many rows is pre-aggregated and its join can be split.
    counts = doses.groupBy("patient_id", "vaccine_id").agg(F.count(F.lit(1)).alias("doses_applied"))
    doses = doses.join(counts, ["patient_id", "vaccine_id"])
    joined = _with_next_step(doses, sequence_lookup(r), "left").join(
        _staff_side(r), F.col("worker_id") == F.col("_staff_id"), "left"
    )
    interval = F.col("next_interval")
    next_date = F.when(interval.isNotNull() & (interval != 0), F.date_add(F.col("applied_date"), interval))
    dose = F.when(F.col("dose_applied").isNull() | (F.col("dose_applied") == ""), F.lit("N/A")).otherwise(
        F.col("dose_applied")
    )
    return joined.select(
        "record_id", "patient_id", "patient_name", "vaccine_id", "vaccine_name",
        dose.alias("dose"), "applied_date",
        _clinician("Dr. ").alias("doctor"),
        F.when(F.col("lot_number") != "", F.col("lot_number")).alias("notes"),
        next_date.alias("next_date"),
    )


def patient_history(r: Registry) -> DataFrame:
    """Each child's doses, newest first, numbered per child.

    The numbering is a range-partitioned rank, not a window per child, so an
    id holding a large share of all doses (a placeholder id typed for unknown
    children, say) is still spread over many tasks.
    """
    _, vaccines_small = _catalogue(r)
    rows = (
        r.doses.filter(F.col("patient_id").isNotNull())
        .join(_vaccine_names(r, vaccines_small), "vaccine_id", "left")
        .select(
            "patient_id", "record_id",
            F.coalesce(F.col("vaccine_name"), F.lit("Desconocida")).alias("vaccine"),
            F.col("dose_applied").alias("dose"),
            "applied_date",
        )
    )
    ranked = group_rank(rows, ["patient_id"], [F.col("applied_date").desc(), F.col("record_id").desc()], "_rank")
    return ranked.select(
        "patient_id", "record_id", "vaccine", "dose", "applied_date", (F.col("_rank") + 1).cast("int").alias("seq")
    )


def _required_labels(r: Registry, vaccines_small: bool) -> DataFrame:
    """Per catalogued vaccine with steps: its labels in step order, repeats kept."""
    ordered = F.array_sort(F.collect_list(F.struct("ideal_age_months", "id_scheme", "dose_number")))
    return (
        r.schedule_steps.join(
            _vaccine_names(r, vaccines_small).select(F.col("vaccine_id"), "vaccine_name"), "vaccine_id"
        )
        .groupBy("vaccine_id", "vaccine_name")
        .agg(F.transform(ordered, lambda s: s["dose_number"]).alias("required"))
    )


def missing_doses(r: Registry) -> DataFrame:
    """For every child and scheduled vaccine, the step labels never recorded
    (exact text), in step order; pairs with nothing missing are dropped.

    The output is children times scheduled vaccines, so the per-vaccine label
    table (one row per catalogued vaccine, size-checked) is broadcast and the
    children are streamed past it; recorded labels are one aggregation per pair.
    """
    steps_small, vaccines_small = _catalogue(r)
    required = bounded_broadcast(_required_labels(r, vaccines_small), steps_small and vaccines_small)
    recorded = (
        r.doses.filter(F.col("patient_id").isNotNull() & F.col("vaccine_id").isNotNull())
        .groupBy("patient_id", "vaccine_id")
        .agg(F.count(F.lit(1)).alias("applied_doses"), F.collect_set("dose_applied").alias("recorded"))
    )
    grid = r.patients.select("patient_id").crossJoin(required)
    joined = grid.join(recorded, ["patient_id", "vaccine_id"], "left")
    missing = F.filter(
        F.col("required"),
        lambda label: ~F.array_contains(F.coalesce(F.col("recorded"), F.array().cast("array<string>")), label),
    )
    return (
        joined.select(
            "patient_id", "vaccine_id", F.col("vaccine_name").alias("vaccine"),
            F.size("required").cast("int").alias("required_doses"),
            F.coalesce(F.col("applied_doses"), F.lit(0)).cast("long").alias("applied_doses"),
            missing.alias("missing_dose_numbers"),
        )
        .filter(F.size("missing_dose_numbers") > 0)
        .select(
            "patient_id", "vaccine_id", "vaccine", "required_doses", "applied_doses",
            F.size("missing_dose_numbers").cast("int").alias("missing_doses"),
            "missing_dose_numbers",
        )
    )


def schedule_progress(r: Registry, as_of: date) -> DataFrame:
    """Per child: doses given, doses pending by their labelled steps after
    ``as_of``, and the truncated share given."""
    history = _dated_doses(r).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("applied"),
        F.count_if(F.col("next_date") > lit_date(as_of)).alias("pending"),
    )
    joined = r.patients.select("patient_id").join(history, "patient_id", "left")
    applied = F.coalesce(F.col("applied"), F.lit(0)).cast("long")
    pending = F.coalesce(F.col("pending"), F.lit(0)).cast("long")
    return joined.select(
        "patient_id",
        applied.alias("applied"),
        pending.alias("pending"),
        (applied + pending).alias("total"),
        truncated_percent(applied, applied + pending).cast("int").alias("pct"),
    )


def patient_vaccine_summary(r: Registry) -> DataFrame:
    """Every child with the sorted distinct names of the vaccines received."""
    _, vaccines_small = _catalogue(r)
    received = (
        r.doses.select("patient_id", "vaccine_id")
        .join(_vaccine_names(r, vaccines_small), "vaccine_id")
        .groupBy("patient_id")
        .agg(F.array_join(F.array_sort(F.collect_set("vaccine_name")), ", ").alias("vaccines_applied"))
    )
    return r.patients.join(received, "patient_id", "left").select(
        "patient_id",
        join_names(F.col("first_name"), F.col("last_name")).alias("patient_name"),
        "birth_date", "vaccines_applied", "blood_type", "allergies",
    )


def age_label(months: Column) -> Column:
    """Readable ideal age: 'Al nacer', whole years from 12 months, else months."""
    return (
        F.when(months == 0, F.lit("Al nacer"))
        .when(months >= 12, F.concat(F.floor(months / 12).cast("int").cast("string"), F.lit(" años")))
        .otherwise(F.concat(months.cast("string"), F.lit(" meses")))
    )


def schedule_listing(r: Registry) -> DataFrame:
    """The official schedule with vaccine names and readable ages.

    The schedule is a catalogue table (size-checked), so one ordered window
    over it is cheap.
    """
    _, vaccines_small = _catalogue(r)
    steps = r.schedule_steps.join(_vaccine_names(r, vaccines_small), "vaccine_id")
    return steps.select(
        "id_scheme", "vaccine_name", "dose_number", "ideal_age_months",
        age_label(F.col("ideal_age_months")).alias("age_label"),
        F.row_number().over(Window.orderBy("ideal_age_months", "id_scheme")).cast("int").alias("seq"),
    )


def _known_pairs(r: Registry, vaccines_small: bool) -> DataFrame:
    """Dose counts per pair of a registered child and a catalogued vaccine."""
    return (
        in_parts(r, "doses", r.doses.select("patient_id", "vaccine_id").where("patient_id is not null"), "patient_id")
        .join(_vaccine_names(r, vaccines_small), "vaccine_id")
        .join(r.patients.select("patient_id"), "patient_id", "left_semi")
        .groupBy("patient_id", "vaccine_id", "vaccine_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def vaccine_completion_rates(r: Registry) -> DataFrame:
    """Per vaccine: children started, children at its full step count, share."""
    steps_small, vaccines_small = _catalogue(r)
    pairs = _known_pairs(r, vaccines_small).join(_step_counts(r, steps_small), "vaccine_id")
    per = pairs.groupBy("vaccine_id", "vaccine_name", "steps").agg(
        F.count(F.lit(1)).alias("started"),
        F.count_if(F.col("n") >= F.col("steps")).alias("completed"),
    )
    return per.select(
        "vaccine_id", "vaccine_name", "steps", "started", "completed",
        percent(F.col("completed"), F.col("started")).alias("completion_percent"),
    )


def coverage_by_birth_cohort(r: Registry) -> DataFrame:
    """Per birth year and scheduled vaccine: children, started, completed."""
    steps_small, vaccines_small = _catalogue(r)
    births = r.patients.select("patient_id", F.year("birth_date").alias("birth_year"))
    cohorts = births.groupBy("birth_year").agg(F.count(F.lit(1)).alias("children"))
    scheduled = _step_counts(r, steps_small).join(
        _vaccine_names(r, vaccines_small).select("vaccine_id"), "vaccine_id"
    )
    pairs = (
        _known_pairs(r, vaccines_small)
        .join(scheduled, "vaccine_id")
        .join(births, "patient_id")
        .groupBy("birth_year", "vaccine_id")
        .agg(
            F.count(F.lit(1)).alias("started"),
            F.count_if(F.col("n") >= F.col("steps")).alias("completed"),
        )
    )
    # Cohorts (one row per birth year) times scheduled vaccines: both sides are
    # small aggregates, the scheduled side size-checked through the catalogue.
    grid = cohorts.crossJoin(bounded_broadcast(scheduled.select("vaccine_id"), steps_small))
    out = grid.join(pairs, ["birth_year", "vaccine_id"], "left")
    started = F.coalesce(F.col("started"), F.lit(0)).cast("long")
    completed = F.coalesce(F.col("completed"), F.lit(0)).cast("long")
    return out.select(
        F.col("birth_year").cast("int").alias("birth_year"), "vaccine_id", "children",
        started.alias("started"), completed.alias("completed"),
        percent(started, F.col("children")).alias("started_percent"),
        percent(completed, F.col("children")).alias("completed_percent"),
    )


def appointment_reminders(r: Registry, as_of: date, days: int = 7) -> DataFrame:
    """Appointments falling due in the ``days`` days from ``as_of`` with the
    contact of each child's first guardian (lowest link id), for reminder
    calls and messages."""
    from vaxspark.operators.directory import NO_GUARDIAN, NO_PHONE

    start = lit_date(as_of)
    due = open_pairs(r).filter(
        (F.col("due_date") >= start) & (F.col("due_date") < F.date_add(start, days))
    )
    first_link = r.guardianships.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.min_by("guardian_id", "relation_id").alias("_guardian_id")
    )
    guardians = r.guardians.select(
        F.col("guardian_id").alias("_g_id"),
        join_names(F.col("name"), F.col("lastname")).alias("_g_name"),
        F.col("number").alias("_g_number"),
    )
    names = r.patients.select(
        "patient_id", join_names(F.col("first_name"), F.col("last_name")).alias("patient_name")
    )
    rows = (
        due.join(names, "patient_id")
        .join(first_link, "patient_id", "left")
        .join(guardians, F.col("_guardian_id") == F.col("_g_id"), "left")
    )
    has_guardian = F.col("_g_id").isNotNull()
    number = F.col("_g_number")
    return rows.select(
        "patient_id", "patient_name", "vaccine_id", "vaccine_name",
        F.col("next_label").alias("next_dose"),
        F.col("due_date").alias("appointment_date"),
        F.when(has_guardian, F.col("_g_name")).otherwise(F.lit(NO_GUARDIAN)).alias("guardian"),
        F.when(has_guardian & number.isNotNull() & (number != 0), number.cast("string"))
        .otherwise(F.lit(NO_PHONE)).alias("contact"),
    )


def zone_overdue_burden(r: Registry, as_of: date) -> DataFrame:
    """Per clinic where each overdue pair's latest dose was given: overdue
    child-vaccine pairs, distinct overdue children and the longest wait, to
    aim outreach. Pairs whose latest dose has no clinic are left out."""
    latest_clinic = (
        r.doses.filter(F.col("patient_id").isNotNull() & F.col("vaccine_id").isNotNull())
        .groupBy("patient_id", "vaccine_id")
        .agg(F.max_by("clinic_location", F.struct("applied_date", "record_id")).alias("zone_name"))
    )
    late = overdue_doses(r, as_of).join(latest_clinic, ["patient_id", "vaccine_id"])
    zone = F.col("zone_name")
    return (
        late.filter(zone.isNotNull() & (zone != ""))
        .groupBy("zone_name")
        .agg(
            F.count(F.lit(1)).alias("overdue_pairs"),
            F.count_distinct("patient_id").alias("overdue_children"),
            F.max("days_overdue").alias("max_days_overdue"),
        )
    )
