"""What each child needs next and when: vaccination cards, missed chances to
vaccinate, and the doses to order.

Steps are counted, not matched by label: a child's n-th dose of a vaccine fills
its n-th step by (ideal age, id). The schedule is a catalogue table; it is
broadcast after a row-count check.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxspark.functions.columns import first_day_aged, lit_date, raw_completed_months, utc_day
from vaxspark.functions.plan import bounded_broadcast, in_parts, table_fits
from vaxspark.operators.schedule import dose_sequence
from vaxspark.sources.registry import Registry
from vaxspark.streaming.scans import resolve_scans


def catalogued_steps(r: Registry) -> DataFrame:
    """The steps of known vaccines with their position, the vaccine's name and
    its age bounds."""
    vaccines = r.vaccines.select(F.col("id_vaccine").alias("vaccine_id"), F.col("name").alias("vaccine_name"), "min_age_months", "max_age_months")
    return bounded_broadcast(dose_sequence(r).join(vaccines, "vaccine_id"), table_fits(r, "schedule_steps") and table_fits(r, "vaccines"))


def vaccination_cards(r: Registry, as_of: date) -> DataFrame:
    """One document per child: every scheduled dose with its ideal date, the
    date given and its state on ``as_of``; ``up_to_date`` if none is overdue."""
    steps = catalogued_steps(r)
    longest = steps.agg(F.max("step_position")).first()[0] or 0
    # Doses beyond the last step are dropped before the shuffle.
    place = Window.partitionBy("patient_id", "vaccine_id").orderBy("applied_date", "record_id")
    doses = r.doses.where("patient_id is not null and vaccine_id is not null").withColumn("step_position", F.row_number().over(place)).where(F.col("step_position") <= longest)
    given = (
        doses.join(steps.select("vaccine_id", "step_position", "id_scheme"), ["vaccine_id", "step_position"])
        .groupBy("patient_id").agg(F.map_from_entries(F.collect_list(F.struct("id_scheme", "applied_date"))).alias("given"))
    )
    entry = F.struct("ideal_age_months", "id_scheme", "vaccine_name", "dose_number", "max_age_months")
    schedule = steps.agg(F.array_sort(F.collect_list(entry)).alias("schedule"))
    day, birth = lit_date(as_of), F.col("birth_date")

    def step(s: Column) -> Column:
        ideal, done = F.add_months(birth, s["ideal_age_months"]), F.col("given")[s["id_scheme"]]
        state = (
            F.when(done.isNotNull(), "given")
            .when(raw_completed_months(day, birth) > s["max_age_months"], "too_old")
            .when(ideal < day, "overdue").otherwise("upcoming")
        )
        return F.struct(
            s["id_scheme"].alias("id_scheme"), s["vaccine_name"].alias("vaccine_name"), s["dose_number"].alias("dose_number"),
            ideal.alias("ideal_date"), done.alias("given_date"), state.alias("state"),
        )

    # The schedule is one row, so this join adds a column.
    cards = r.patients.select("patient_id", "birth_date").join(given, "patient_id", "left").crossJoin(F.broadcast(schedule))
    cards = cards.select("patient_id", F.transform("schedule", step).alias("steps"))
    return cards.select("patient_id", (~F.exists("steps", lambda s: s["state"] == "overdue")).alias("up_to_date"), "steps")


def vaccine_demand_plan(r: Registry, as_of: date, months: int) -> DataFrame:
    """Doses of each scheduled vaccine that fall due in each of the ``months``
    calendar months from ``as_of`` on, and the stock left after them.

    Children are counted by birth date and doses given first, so the outstanding
    steps of a whole population are worked out for a few thousand groups.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    steps, day = catalogued_steps(r), lit_date(as_of)
    scheduled = steps.select("vaccine_id").distinct()
    born = r.patients.groupBy("birth_date").agg(F.count(F.lit(1)).alias("born"))
    pairs = r.doses.join(scheduled, "vaccine_id", "left_semi").groupBy("patient_id", "vaccine_id").agg(F.count(F.lit(1)).alias("given"))
    started = pairs.join(r.patients.select("patient_id", "birth_date"), "patient_id").groupBy("birth_date", "vaccine_id", "given").agg(F.count(F.lit(1)).alias("children"))
    # Every birth date meets every vaccine: those not started have no dose yet.
    begun = started.groupBy("birth_date", "vaccine_id").agg(F.sum("children").alias("begun"))
    waiting = born.crossJoin(bounded_broadcast(scheduled, table_fits(r, "vaccines"))).join(begun, ["birth_date", "vaccine_id"], "left").select(
        "birth_date", "vaccine_id", F.lit(0).cast("long").alias("given"), (F.col("born") - F.coalesce("begun", F.lit(0))).alias("children"),
    )
    open_steps = started.unionByName(waiting).join(steps, "vaccine_id").where("step_position > given and children > 0")
    due = F.greatest(F.add_months("birth_date", F.col("ideal_age_months")), day)
    due_steps = open_steps.withColumn("due", due).where(F.coalesce(raw_completed_months(F.col("due"), F.col("birth_date")) <= F.col("max_age_months"), F.lit(True)))
    demand = due_steps.groupBy("vaccine_id", F.trunc("due", "month").alias("month")).agg(F.sum("children").alias("doses"))
    first = F.trunc(day, "month")
    calendar = r.vaccines.select(F.col("id_vaccine").alias("vaccine_id"), "inventory").join(scheduled, "vaccine_id", "left_semi").withColumn(
        "month", F.explode(F.sequence(first, F.add_months(first, months - 1), F.expr("interval 1 month"))),
    )
    plan = calendar.join(demand, ["vaccine_id", "month"], "left").withColumn("doses_due", F.coalesce("doses", F.lit(0)))
    so_far = Window.partitionBy("vaccine_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return plan.select("vaccine_id", "month", "doses_due", (F.col("inventory") - F.sum("doses_due").over(so_far)).alias("stock_left"))


def clinic_visits(r: Registry) -> DataFrame:
    """The days on which a known child was sighted: patient_id, visit_date."""
    events = in_parts(r, "scan_events", r.scan_events, "event_id")
    seen = resolve_scans(r, events).where("outcome = 'resolved'").select("patient_id", utc_day(F.col("scanned_at")).alias("visit_date"))
    logged = r.scan_log.where("patient_id is not null").select("patient_id", utc_day(F.col("scanned_at")).alias("visit_date"))
    return in_parts(r, "scan_events", seen.union(logged), "patient_id").distinct()


def missed_vaccination_visits(r: Registry) -> DataFrame:
    """Days a child was at the clinic while a dose was due and allowed, and none
    of that vaccine was recorded.

    Between two doses nothing changes: each stretch has one next step and one
    window of days on which it could be given. Visits are matched with these
    windows, a few for each child and vaccine, and never with single doses.
    """
    visits, steps = clinic_visits(r), catalogued_steps(r)
    children = r.patients.select("patient_id", "birth_date").join(visits, "patient_id", "left_semi")
    given = r.doses.select("patient_id", "vaccine_id", "applied_date").where("patient_id is not null and vaccine_id is not null")
    days = in_parts(r, "doses", given, "patient_id").join(children, "patient_id", "left_semi").groupBy("patient_id", "vaccine_id", "applied_date").agg(F.count(F.lit(1)).alias("n"))
    course = Window.partitionBy("patient_id", "vaccine_id").orderBy("applied_date")
    after = days.select(
        "patient_id", "vaccine_id", F.sum("n").over(course).alias("given"), F.col("applied_date").alias("last_date"),
        F.lead("applied_date").over(course).alias("next_date"),
    )
    begun = days.groupBy("patient_id", "vaccine_id").agg(F.min("applied_date").alias("next_date"))
    before = children.select("patient_id").crossJoin(steps.select("vaccine_id").distinct()).join(begun, ["patient_id", "vaccine_id"], "left").select(
        "patient_id", "vaccine_id", F.lit(0).cast("long").alias("given"), F.lit(None).cast("date").alias("last_date"), "next_date",
    )
    state = after.unionByName(before).withColumn("step_position", F.col("given") + 1).join(steps, ["vaccine_id", "step_position"]).join(children, "patient_id")
    birth = F.col("birth_date")
    windows = state.select(
        "patient_id", "vaccine_id", "dose_number",
        F.greatest(
            birth, first_day_aged(birth, F.greatest("ideal_age_months", "min_age_months")),
            F.date_add("last_date", F.greatest(F.coalesce("min_interval_days", F.lit(0)), F.lit(1))),
        ).alias("opens"),
        # The first day on which it is too late, NULL if that never comes.
        F.least("next_date", first_day_aged(birth, F.col("max_age_months") + 1)).alias("closes"),
    ).where("closes is null or opens < closes")
    chances = visits.join(windows, "patient_id").where("visit_date >= opens and (closes is null or visit_date < closes)")
    return chances.select("patient_id", "visit_date", "vaccine_id", "dose_number")
