"""Who is protected: doses that count, coverage over time, and children exposed
to a contagious one.

Steps are counted, not matched by label, in the order (ideal age, id). Catalogue
tables are broadcast after a row-count check.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxspark.functions.columns import first_day_aged, lit_date, percent, raw_completed_months, utc_day
from vaxspark.functions.plan import bounded_broadcast, in_parts, table_fits
from vaxspark.operators.planning import catalogued_steps
from vaxspark.operators.schedule import dose_sequence
from vaxspark.sources.registry import Registry
from vaxspark.streaming.scans import resolved_sightings


def _vaccine_rules(r: Registry) -> DataFrame:
    """One row per catalogued vaccine: age bounds and the labels and intervals
    of its steps in order (empty without steps)."""
    step = F.struct("step_position", "dose_number", F.coalesce("min_interval_days", F.lit(0)).alias("wait"))
    steps = dose_sequence(r).groupBy("vaccine_id").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    vaccines = r.vaccines.select(F.col("id_vaccine").alias("vaccine_id"), "min_age_months", "max_age_months", F.lit(True).alias("known_vaccine"))
    rules = vaccines.join(steps, "vaccine_id", "left").withColumn("steps", F.coalesce("steps", F.array().cast(steps.schema["steps"].dataType)))
    return bounded_broadcast(rules, table_fits(r, "vaccines") and table_fits(r, "schedule_steps"))


def dose_validity_audit(r: Registry) -> DataFrame:
    """Every recorded dose with whether it counts, else the first rule that it
    breaks, and the label of the step that it fills.

    Doses of a pair are judged in order of (applied_date, record_id) and only
    valid ones move the pair on. Those valid on one day are always its first
    ones, so each day passes on no more doses than the schedule has steps, and
    a pair's course stays short however often its doses were entered.
    """
    children = r.patients.select("patient_id", "birth_date")
    age = raw_completed_months(F.col("applied_date"), F.col("birth_date"))
    doses = in_parts(r, "doses", r.doses.select("record_id", "patient_id", "vaccine_id", "applied_date"), "patient_id").join(children, "patient_id", "left").join(_vaccine_rules(r), "vaccine_id", "left")
    judged = doses.select(
        "record_id", "patient_id", "vaccine_id", "applied_date", "steps",
        F.when(F.col("birth_date").isNull(), "unknown_patient").when(F.col("known_vaccine").isNull(), "unknown_vaccine")
        .when(F.col("applied_date") < F.col("birth_date"), "before_birth").alias("refused"),
        F.when(age < F.col("min_age_months"), "too_young").when(age > F.col("max_age_months"), "too_old").alias("wrong_age"),
    )

    judged = in_parts(r, "doses", judged, "patient_id", "vaccine_id")
    longest = dose_sequence(r).agg(F.max("step_position")).first()[0] or 0
    daily = Window.partitionBy("patient_id", "vaccine_id", "applied_date").orderBy("record_id")
    open_doses = judged.where("refused is null and wrong_age is null").withColumn("_n", F.row_number().over(daily)).where(F.col("_n") <= longest)
    course = open_doses.groupBy("patient_id", "vaccine_id").agg(
        F.array_sort(F.collect_list(F.struct("applied_date", "record_id"))).alias("course"), F.any_value("steps").alias("steps"),
    )

    def early(valid: Column, day: Column) -> Column:
        """Whether too few days have passed since the latest valid dose."""
        last, step = F.try_element_at(valid, F.lit(-1)), F.get("steps", F.size(valid))
        return F.coalesce(F.datediff(day, last["applied_date"]) < step["wait"], F.lit(False))

    def judge(valid: Column, dose: Column) -> Column:
        counts = (F.size(valid) < F.size("steps")) & ~early(valid, dose["applied_date"])
        return F.when(counts, F.concat(valid, F.array(dose))).otherwise(valid)

    nothing = F.array().cast("array<struct<applied_date:date,record_id:bigint>>")
    valid = course.select("patient_id", "vaccine_id", F.aggregate("course", nothing, judge).alias("valid"))

    before = F.filter(F.coalesce("valid", nothing), lambda v: v < F.struct("applied_date", "record_id"))
    told = judged.join(valid, ["patient_id", "vaccine_id"], "left").withColumn("before", before)
    reason = (
        F.when(F.col("refused").isNotNull(), F.col("refused")).when(F.size("before") >= F.size("steps"), "schedule_complete")
        .when(F.col("wrong_age").isNotNull(), F.col("wrong_age")).when(early(F.col("before"), F.col("applied_date")), "too_soon")
    )
    told = told.withColumn("reason", reason)
    return told.select(
        "record_id", F.col("reason").isNull().alias("valid"), "reason",
        F.when(F.col("reason").isNull(), F.get("steps", F.size("before"))["dose_number"]).alias("dose_label"),
    )


def _month_after(day: Column) -> Column:
    """The first of a month that comes next after a day."""
    return F.add_months(F.trunc(day, "month"), 1)


def coverage_trend(r: Registry, date_from: date, date_to: date) -> DataFrame:
    """For each scheduled vaccine and each first of a month in the range: children
    with a step due who aren't too old, and those of them up to date.

    A child joins and leaves either count on certain months. Only these changes
    are gathered, summed up by month and added up over the calendar, so
    no child is repeated for every month.
    """
    steps = catalogued_steps(r).select("vaccine_id", "step_position", "ideal_age_months", "max_age_months")
    birth, start = F.col("birth_date"), lit_date(date_from)
    too_old = _month_after(F.date_sub(first_day_aged(birth, F.col("max_age_months") + 1), 1))

    born = r.patients.groupBy("birth_date").agg(F.count(F.lit(1)).alias("n"))
    first_steps = bounded_broadcast(steps.where("step_position = 1"), table_fits(r, "schedule_steps"))
    children = born.crossJoin(first_steps).select(
        "vaccine_id", F.lit("children").alias("kind"), "n", _month_after(F.add_months(birth, F.col("ideal_age_months"))).alias("joins"), too_old.alias("leaves"),
    )

    # A child with the k-th dose is up to date from then on until step k + 1 is due.
    following = steps.select("vaccine_id", (F.col("step_position") - 1).alias("step_position"), F.col("ideal_age_months").alias("next_age_months"))
    spans = bounded_broadcast(steps.join(following, ["vaccine_id", "step_position"], "left"), table_fits(r, "schedule_steps"))
    place = Window.partitionBy("patient_id", "vaccine_id").orderBy("applied_date", "record_id")
    longest = steps.agg(F.max("step_position")).first()[0] or 0
    given = (
        r.doses.where((F.col("applied_date") < lit_date(date_to)) & F.col("patient_id").isNotNull() & F.col("vaccine_id").isNotNull())
        .select("patient_id", "vaccine_id", "applied_date", F.row_number().over(place).alias("step_position")).where(F.col("step_position") <= longest)
    )
    covered = given.join(spans, ["vaccine_id", "step_position"]).join(r.patients.select("patient_id", "birth_date"), "patient_id").select(
        "vaccine_id", F.lit("up_to_date").alias("kind"), F.lit(1).cast("long").alias("n"),
        _month_after(F.greatest("applied_date", F.add_months(birth, F.col("ideal_age_months")))).alias("joins"),
        F.least(_month_after(F.add_months(birth, F.col("next_age_months"))), too_old).alias("leaves"),
    )

    spells = children.unionByName(covered).where("leaves is null or joins < leaves")
    first = F.when(F.dayofmonth(start) == 1, start).otherwise(_month_after(start))
    change = F.explode(F.array(F.struct(F.greatest("joins", first).alias("month"), F.col("n").alias("by")), F.struct(F.col("leaves").alias("month"), (-F.col("n")).alias("by"))))
    changes = (
        spells.where(F.coalesce(F.col("leaves") > first, F.lit(True))).select("vaccine_id", "kind", change.alias("c")).where("c.month is not null")
        .groupBy("vaccine_id", "c.month").agg(*(F.sum(F.when(F.col("kind") == k, F.col("c.by"))).alias(k) for k in ("children", "up_to_date")))
    )
    days = F.filter(F.sequence(F.trunc(start, "month"), F.greatest(start, lit_date(date_to)), F.expr("interval 1 month")), lambda m: m.between(start, lit_date(date_to)))
    calendar = steps.select("vaccine_id").distinct().select("vaccine_id", F.explode(days).alias("month"))
    so_far = Window.partitionBy("vaccine_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda k: F.coalesce(F.sum(k).over(so_far), F.lit(0)).alias(k)
    trend = calendar.join(changes, ["vaccine_id", "month"], "left").select("vaccine_id", "month", total("children"), total("up_to_date"))
    return trend.withColumn("percent", percent(F.col("up_to_date"), F.col("children")))


def exposure_contacts(r: Registry, cases: DataFrame, date_from: date, date_to: date, minutes: int, vaccine_id: int) -> DataFrame:
    """Children sighted where a child of ``cases`` (patient_id) was at the same
    moment or at most ``minutes`` before, with the doses of a vaccine that they
    had had by then.

    Sightings of one case close in time at one place become one stay, and stays
    are met by time slot, so a sighting is compared with the cases that were
    near in time only.
    """
    if minutes < 0:
        raise ValueError("minutes can't be negative")
    cases = cases.select("patient_id").where("patient_id is not null").distinct()
    day = utc_day(F.col("scanned_at"))
    seen = resolved_sightings(r, r.scan_events).where(F.col("lugar").isNotNull() & day.between(lit_date(date_from), lit_date(date_to)))
    seen = seen.select("event_id", "patient_id", "lugar", "scanned_at")
    reach, slot = minutes * 60_000_000, max(minutes, 1) * 60_000_000
    at = F.unix_micros("scanned_at")

    gap = f"{minutes} minutes" if minutes else "1 microsecond"
    stays = seen.join(cases, "patient_id", "left_semi").groupBy(F.session_window("scanned_at", gap), "lugar", F.col("patient_id").alias("case_id")).agg(
        F.min(at).alias("since"), (F.max(at) + reach).alias("until"),
    )
    slot_of = lambda t: F.floor(t / F.lit(slot))
    stays = stays.select("lugar", "case_id", "since", "until", F.explode(F.sequence(slot_of(F.col("since")), slot_of(F.col("until")))).alias("slot"))
    others = seen.join(cases, "patient_id", "left_anti").withColumn("at", at).withColumn("slot", slot_of(F.col("at")))
    met = others.join(stays, ["lugar", "slot"]).where("at between since and until")
    exposed = met.groupBy("patient_id").agg(
        F.min("scanned_at").alias("first_exposed_at"), F.count_distinct("event_id").alias("exposures"), F.count_distinct("case_id").alias("cases_met"),
    )
    doses = r.doses.where(F.col("vaccine_id") == vaccine_id).groupBy("patient_id", "applied_date").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.when(F.col("applied_date") < utc_day(F.col("first_exposed_at")), F.col("n"))
    return exposed.join(doses, "patient_id", "left").groupBy("patient_id", "first_exposed_at", "exposures", "cases_met").agg(
        F.coalesce(F.sum(earlier), F.lit(0)).alias("doses_before"),
    )
