"""Coming appointments: visits that serve a whole family, and the children most
likely to miss theirs.

A child's n-th dose of a vaccine fills its n-th step by (ideal age, id). The
schedule is a catalogue table; it is broadcast after a row-count check.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxspark.functions.columns import first_day_aged, lit_date
from vaxspark.functions.plan import bounded_broadcast, table_fits
from vaxspark.operators.planning import catalogued_steps
from vaxspark.sources.registry import Registry

# An appointment is kept if the dose is given at most so many days after it.
GRACE_DAYS = 30
# Past appointments older than this say little about today's families.
LEARNING_MONTHS = 36
# A group of past appointments counts as much as the wider group around it once
# it holds so many.
PRIOR_APPOINTMENTS = 10


def families(r: Registry) -> DataFrame:
    """Every child with its family: family_id (the lowest patient_id of the
    children whose first link names the same registered guardian) and
    guardian_id. A child without such a guardian is a family alone."""
    first = r.guardianships.where("patient_id is not null").groupBy("patient_id").agg(F.min_by("guardian_id", "relation_id").alias("guardian_id"))
    known = first.join(r.guardians.select("guardian_id"), "guardian_id", "left_semi")
    children = r.patients.select("patient_id", "birth_date").join(known, "patient_id", "left")
    eldest = children.where("guardian_id is not null").groupBy("guardian_id").agg(F.min("patient_id").alias("family_id"))
    return children.join(eldest, "guardian_id", "left").withColumn("family_id", F.coalesce("family_id", "patient_id"))


def next_doses(r: Registry, as_of: date, until: date) -> DataFrame:
    """Each child's next dose of every vaccine and the first day of the range on
    which schedule, age bounds and interval allow it, if there is one."""
    steps = catalogued_steps(r)
    given = r.doses.where("patient_id is not null and vaccine_id is not null").groupBy("patient_id", "vaccine_id").agg(
        F.count(F.lit(1)).alias("given"), F.max("applied_date").alias("last_date"),
    )
    vaccines = bounded_broadcast(steps.select("vaccine_id").distinct(), table_fits(r, "schedule_steps"))
    pairs = families(r).crossJoin(vaccines).join(given, ["patient_id", "vaccine_id"], "left")
    following = pairs.withColumn("step_position", F.coalesce("given", F.lit(0)) + 1).join(steps, ["vaccine_id", "step_position"])
    birth, wait = F.col("birth_date"), F.col("min_interval_days")
    # greatest() skips what a vaccine doesn't ask for.
    first_day = F.greatest(
        lit_date(as_of), F.add_months(birth, F.col("ideal_age_months")), first_day_aged(birth, F.col("min_age_months")),
        F.when(wait != 0, F.date_add("last_date", wait)),
    )
    too_old = first_day_aged(birth, F.col("max_age_months") + 1)
    allowed = (F.col("first_day") <= lit_date(until)) & F.coalesce(F.col("first_day") < too_old, F.lit(True))
    return following.withColumn("first_day", first_day).where(allowed).select("family_id", "guardian_id", "patient_id", "vaccine_id", "dose_number", "first_day")


def family_visit_plan(r: Registry, as_of: date, until: date, window_days: int) -> DataFrame:
    """Visits that give the children of a family their next doses together.

    The earliest open dose starts a visit, and every dose possible at most
    ``window_days`` later joins it. Where visits start depends on the distinct
    days only, so a family brings at most one value for each day of the range
    to that decision, however many children it has.
    """
    if window_days < 0:
        raise ValueError("window_days can't be negative")
    doses = next_doses(r, as_of, until)

    def start(starts: Column, day: Column) -> Column:
        joins = day <= F.date_add(F.try_element_at(starts, F.lit(-1)), window_days)
        return F.when(joins, starts).otherwise(F.concat(starts, F.array(day)))

    days = doses.groupBy("family_id").agg(F.array_sort(F.collect_set("first_day")).alias("days"))
    starts = days.select("family_id", F.aggregate("days", F.array().cast("array<date>"), start).alias("starts"))
    visit = F.array_max(F.filter("starts", lambda s: s <= F.col("first_day")))
    visits = doses.join(starts, "family_id").groupBy("family_id", "guardian_id", visit.alias("start")).agg(
        F.max("first_day").alias("visit_date"), F.array_sort(F.collect_list(F.struct("patient_id", "vaccine_id", "dose_number"))).alias("doses"),
    )
    return visits.select("family_id", "guardian_id", "visit_date", "doses")


def missed_appointment_risk(r: Registry, as_of: date) -> DataFrame:
    """Every appointment open on ``as_of`` with the estimated probability that no
    dose is given until ``GRACE_DAYS`` after it. Only earlier doses are read.

    Families come when the child reaches the age the schedule names, so what
    counts is how far an appointment lies from that day. Past appointments are
    grouped by step and that distance; small groups lean on all steps at the same
    distance, and these on the overall share. A past appointment weighs as much
    as the part of its waiting time during which it was still open, since those
    kept early are seldom on a list of open ones.
    """
    day = lit_date(as_of)
    steps = catalogued_steps(r).select("vaccine_id", "step_position", "ideal_age_months", "min_interval_days")
    doses = r.doses.where((F.col("applied_date") < day) & F.col("patient_id").isNotNull() & F.col("vaccine_id").isNotNull())
    days = doses.groupBy("patient_id", "vaccine_id", "applied_date").agg(F.count(F.lit(1)).alias("n"))
    course = Window.partitionBy("patient_id", "vaccine_id").orderBy("applied_date")
    states = days.select(
        "patient_id", "vaccine_id", (F.sum("n").over(course) + 1).alias("step_position"), F.col("applied_date").alias("last_date"),
        F.lead("applied_date").over(course).alias("next_date"),
    )
    appointment = F.date_add("last_date", F.coalesce("min_interval_days", F.lit(0)))
    months_late = F.floor(F.datediff("appointment_date", F.add_months("birth_date", F.col("ideal_age_months"))) / 30)
    appointments = (
        states.join(steps, ["vaccine_id", "step_position"]).join(r.patients.select("patient_id", "birth_date"), "patient_id")
        .withColumn("appointment_date", appointment).withColumn("months_late", F.greatest(F.lit(-12), F.least(F.lit(12), months_late)))
    )

    settled = (F.date_add("appointment_date", GRACE_DAYS) < day) & (F.col("appointment_date") >= F.add_months(day, -LEARNING_MONTHS))
    open_share = F.datediff(F.least("appointment_date", "next_date"), "last_date") / F.datediff("appointment_date", "last_date")
    kept = F.coalesce(F.col("next_date") <= F.date_add("appointment_date", GRACE_DAYS), F.lit(False))
    past = appointments.where(settled & (F.col("appointment_date") > F.col("last_date"))).withColumn("weight", open_share)
    groups = past.groupBy("vaccine_id", "step_position", "months_late").agg(
        F.sum("weight").alias("n"), F.sum(F.when(kept, 0.0).otherwise(F.col("weight"))).alias("missed"),
    )

    def leaning(on: Column) -> Column:
        """The share missed, drawn towards that of the wider group."""
        return (F.coalesce("missed", F.lit(0.0)) + PRIOR_APPOINTMENTS * on) / (F.coalesce("n", F.lit(0.0)) + PRIOR_APPOINTMENTS)

    # At most 25 distances for each step of the schedule.
    small = table_fits(r, "schedule_steps")
    overall = groups.agg(F.coalesce(F.try_divide(F.sum("missed"), F.sum("n")), F.lit(0.5)).alias("overall"))
    wide = groups.groupBy("months_late").agg(F.sum("n").alias("n"), F.sum("missed").alias("missed"))
    coming = appointments.where(F.col("next_date").isNull() & (F.col("appointment_date") >= day)).crossJoin(F.broadcast(overall))
    coming = coming.join(F.broadcast(wide), "months_late", "left").withColumn("wide", leaning(F.col("overall"))).drop("n", "missed")
    coming = coming.join(bounded_broadcast(groups, small), ["vaccine_id", "step_position", "months_late"], "left")
    return coming.select("patient_id", "vaccine_id", "appointment_date", leaning(F.col("wide")).alias("risk"))
