"""Population reports over administered doses.

Every report filters the dose facts once by date range (the filter reaches the
Parquet scan) and aggregates with partial, map-side aggregation before any
shuffle. Distinct counts are planned by Spark as a two-level aggregation on
(group, patient_id) first, so a clinic holding a large share of all doses is
pre-aggregated before it is shuffled on its own key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxspark.functions.columns import half_up_ratio, lit_date, percent
from vaxspark.functions.plan import bounded_broadcast, table_fits
from vaxspark.sources.registry import Registry

# Map tiers of the all-time risk map: doses per location.
MAP_HIGH_FROM = 10
MAP_MEDIUM_FROM = 4
# Report tiers of the public report: doses per zone within the range.
REPORT_HIGH_FROM = 40
REPORT_MEDIUM_FROM = 20


def in_range(doses: DataFrame, date_from: date, date_to: date) -> DataFrame:
    """Doses applied within ``[date_from, date_to]``, both ends included."""
    return doses.filter(F.col("applied_date").between(lit_date(date_from), lit_date(date_to)))


def _step_lookup(r: Registry) -> DataFrame:
    """The lowest-id step per (vaccine_id, exact label): the step a labelled
    dose refers to."""
    return r.schedule_steps.groupBy("vaccine_id", "dose_number").agg(
        F.min_by(F.struct("id_scheme", "ideal_age_months", "min_interval_days"), F.col("id_scheme")).alias("step")
    ).select(
        F.col("vaccine_id").alias("step_vaccine_id"),
        F.col("dose_number").alias("step_label"),
        F.col("step.id_scheme").alias("step_id"),
        F.col("step.ideal_age_months").alias("step_ideal_age_months"),
        F.col("step.min_interval_days").alias("step_min_interval_days"),
    )


def dose_delay_rows(r: Registry, date_from: date, date_to: date) -> DataFrame:
    """record_id, vaccine_id, delay_days for in-range doses of known patients.

    The step is the lowest ``id_scheme`` with the dose's vaccine and an exactly
    equal label, a NULL label matching ''. The delay is the days from birth
    date plus the step's ideal age in calendar months (clamped to the month's
    end) to the dose, floored at 0; NULL when no step matches.
    """
    doses = in_range(r.doses, date_from, date_to).select(
        "record_id", "patient_id", "vaccine_id", "applied_date", "dose_applied"
    )
    return _with_delay(r, doses, "inner").select("record_id", "vaccine_id", "delay_days")


def _with_delay(r: Registry, doses: DataFrame, how: str) -> DataFrame:
    """Doses joined (``how``) with their children, and the delay_days of each."""
    steps_small = table_fits(r, "schedule_steps")
    steps = bounded_broadcast(_step_lookup(r), steps_small)
    patients = r.patients.select("patient_id", "birth_date")
    joined = doses.join(patients, "patient_id", how).join(
        steps,
        (F.col("vaccine_id") == F.col("step_vaccine_id"))
        & (F.coalesce(F.col("dose_applied"), F.lit("")) == F.col("step_label")),
        "left",
    )
    ideal = F.add_months(F.col("birth_date"), F.col("step_ideal_age_months"))
    days = F.datediff(F.col("applied_date"), ideal)
    delay = F.when(F.col("step_id").isNull(), F.lit(None)).otherwise(
        F.when(days < 0, F.lit(0)).otherwise(days)
    )
    return joined.withColumn("delay_days", delay.cast("int"))


def dose_delays(r: Registry, date_from: date, date_to: date) -> DataFrame:
    """Days each in-range dose came after the ideal age of its labelled step."""
    return dose_delay_rows(r, date_from, date_to).select("record_id", "delay_days")


def _zone_stats(doses: DataFrame) -> DataFrame:
    """Doses and distinct children per non-empty clinic location (exact text)."""
    zone = F.col("clinic_location")
    return (
        doses.filter(zone.isNotNull() & (zone != ""))
        .groupBy(zone.alias("zone_name"))
        .agg(
            F.count(F.lit(1)).alias("doses_applied"),
            F.count_distinct("patient_id").alias("unique_patients"),
        )
    )


def report_tier(doses: Column) -> tuple[Column, Column]:
    """Level and label of a zone's activity."""
    level = (
        F.when(doses >= REPORT_HIGH_FROM, "high")
        .when(doses >= REPORT_MEDIUM_FROM, "medium")
        .otherwise("low")
    )
    label = (
        F.when(doses >= REPORT_HIGH_FROM, "Alto")
        .when(doses >= REPORT_MEDIUM_FROM, "Medio")
        .otherwise("Bajo")
    )
    return level, label


def report_zone_risk(r: Registry, date_from: date, date_to: date, min_group: int = 10) -> DataFrame:
    """Activity tiers of clinics in a range, only for zones with at least
    ``min_group`` distinct children (small zones are not published)."""
    stats = _zone_stats(in_range(r.doses, date_from, date_to)).filter(
        F.col("unique_patients") >= min_group
    )
    level, label = report_tier(F.col("doses_applied"))
    return stats.select(
        "zone_name", "doses_applied", "unique_patients",
        level.alias("risk_level"), label.alias("risk_label"),
    )


def report_kpis(r: Registry, date_from: date, date_to: date, min_group: int = 10) -> DataFrame:
    """Headline figures for a date range; always exactly one row."""
    doses = in_range(r.doses, date_from, date_to)
    totals = doses.agg(
        F.count(F.lit(1)).alias("total_doses_applied"),
        F.count_distinct("patient_id").alias("reached_population"),
    )
    target = r.patients.agg(F.count(F.lit(1)).alias("target_population"))
    delays = dose_delay_rows(r, date_from, date_to).agg(
        F.sum("delay_days").alias("_delay_sum"), F.count("delay_days").alias("_delay_n")
    )
    zones = _zone_stats(doses).filter(F.col("unique_patients") >= min_group).agg(
        F.count(F.lit(1)).alias("active_zones")
    )
    one = totals.crossJoin(target).crossJoin(delays).crossJoin(zones)
    return one.select(
        "total_doses_applied",
        "target_population",
        "reached_population",
        percent(F.col("reached_population"), F.col("target_population")).alias("coverage_percent"),
        half_up_ratio(F.coalesce(F.col("_delay_sum"), F.lit(0)), F.col("_delay_n")).alias("avg_delay_days"),
        "active_zones",
    )


def report_monthly(r: Registry, date_from: date, date_to: date, min_group: int = 10) -> DataFrame:
    """Doses and distinct children per calendar month within a range.

    ``min_group`` is accepted for symmetry with the other reports and has no
    effect: monthly figures are not suppressed.
    """
    del min_group
    month = F.trunc(F.col("applied_date"), "month")
    return (
        in_range(r.doses, date_from, date_to)
        .groupBy(month.alias("period_start"))
        .agg(
            F.count(F.lit(1)).alias("doses_applied"),
            F.count_distinct("patient_id").alias("unique_patients"),
        )
        .select(
            "period_start",
            F.date_format("period_start", "yyyy-MM").alias("period_label"),
            "doses_applied",
            "unique_patients",
        )
    )


def report_vaccine_share(r: Registry, date_from: date, date_to: date, k: int = 8) -> DataFrame:
    """The ``k`` vaccine names with most doses in range and their share of
    every in-range dose (counted before matching the catalogue)."""
    doses = in_range(r.doses, date_from, date_to).select("vaccine_id", "patient_id")
    total = doses.agg(F.count(F.lit(1)).alias("_all"))
    vaccines = bounded_broadcast(
        r.vaccines.select(F.col("id_vaccine").alias("vaccine_id"), F.col("name").alias("vaccine_name")),
        table_fits(r, "vaccines"),
    )
    per_name = doses.join(vaccines, "vaccine_id").groupBy("vaccine_name").agg(
        F.count(F.lit(1)).alias("doses_applied"),
        F.count_distinct("patient_id").alias("unique_patients"),
    )
    top = per_name.orderBy(F.col("doses_applied").desc(), F.col("vaccine_name").asc()).limit(k)
    return top.crossJoin(total).select(
        "vaccine_name", "doses_applied", "unique_patients",
        percent(F.col("doses_applied"), F.col("_all")).alias("share_percent"),
    )


def report_groups(r: Registry, date_from: date, date_to: date) -> DataFrame:
    """The figures of every part of the public report from one pass over the doses.

    One row per group: kind (``all``, ``month``, ``vaccine`` or ``zone``), month,
    name, doses_applied, unique_patients, delay_sum and delays. The doses are
    shuffled once, by child, which serves the join with the children and the
    distinct counts of all groups. Doses without a child are spread by record.
    """
    names = bounded_broadcast(
        r.vaccines.select(F.col("id_vaccine").alias("vaccine_id"), F.col("name").alias("vaccine_name"), F.lit(True).alias("catalogued")),
        table_fits(r, "vaccines"),
    )
    nobody = -1 - F.pmod("record_id", F.lit(10_000))
    doses = in_range(r.doses, date_from, date_to).select(
        "record_id", "vaccine_id", "applied_date", "dose_applied", "clinic_location",
        F.col("patient_id").isNotNull().alias("named"), F.coalesce("patient_id", nobody).alias("patient_id"),
    )

    def group(kind: str, month: Column | None = None, name: Column | None = None) -> Column:
        month, name = (F.lit(None) if c is None else c for c in (month, name))
        return F.struct(F.lit(kind).alias("kind"), month.cast("date").alias("month"), name.cast("string").alias("name"))

    zone = F.col("clinic_location")
    groups = F.array_compact(F.array(
        group("all"), group("month", month=F.trunc("applied_date", "month")),
        F.when(F.col("catalogued"), group("vaccine", name=F.col("vaccine_name"))), F.when(zone != "", group("zone", name=zone)),
    ))
    delay = F.when(F.col("named"), F.col("delay_days"))
    per_child = (
        _with_delay(r, doses.join(names, "vaccine_id", "left"), "left").select("patient_id", "named", delay.alias("delay"), F.explode(groups).alias("group"))
        .groupBy("patient_id", "group").agg(
            F.count(F.lit(1)).alias("n"), F.max("named").alias("named"), F.sum("delay").alias("delay_sum"), F.count("delay").alias("delays"),
        )
    )
    return per_child.groupBy("group").agg(
        F.sum("n").alias("doses_applied"), F.count_if("named").alias("unique_patients"), F.sum("delay_sum").alias("delay_sum"), F.sum("delays").alias("delays"),
    ).select("group.*", "doses_applied", "unique_patients", "delay_sum", "delays")


def _map_tier(cases: Column) -> Column:
    return (
        F.when(cases >= MAP_HIGH_FROM, "high")
        .when(cases >= MAP_MEDIUM_FROM, "medium")
        .otherwise("low")
    )


def zone_risk_map(r: Registry) -> DataFrame:
    """All-time doses per non-NULL clinic location with the map's tier."""
    zone = F.col("clinic_location")
    counts = r.doses.filter(zone.isNotNull()).groupBy(zone.alias("name")).agg(
        F.count(F.lit(1)).alias("cases")
    )
    return counts.select("name", "cases", _map_tier(F.col("cases")).alias("risk"))


def zone_risk_summary(r: Registry) -> DataFrame:
    """Number of zones in each tier of the all-time map, and in total."""
    m = zone_risk_map(r)
    return m.agg(
        F.count_if(F.col("risk") == "high").alias("high_zones"),
        F.count_if(F.col("risk") == "medium").alias("medium_zones"),
        F.count_if(F.col("risk") == "low").alias("low_zones"),
        F.count(F.lit(1)).alias("total_zones"),
    )


def dashboard_counts(r: Registry, as_of: date) -> DataFrame:
    """Registered children, vaccine types, and doses given on ``as_of``."""
    patients = r.patients.agg(F.count(F.lit(1)).alias("total_patients"))
    vaccines = r.vaccines.agg(F.count(F.lit(1)).alias("total_vaccines"))
    today = r.doses.filter(F.col("applied_date") == lit_date(as_of)).agg(
        F.count(F.lit(1)).alias("applications_today")
    )
    return patients.crossJoin(vaccines).crossJoin(today)


def _distinct_with_null(col: str) -> Column:
    """Distinct values of ``col`` with NULL counted as one more value."""
    return F.count_distinct(col) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


def application_stats(r: Registry, as_of: date) -> DataFrame:
    """Figures of the dose log page."""
    vaccines = bounded_broadcast(
        r.vaccines.select(F.col("id_vaccine").alias("vaccine_id")), table_fits(r, "vaccines")
    )
    listed = (
        r.doses.select("patient_id", "vaccine_id")
        .join(vaccines, "vaccine_id", "left_semi")
        .join(r.patients.select("patient_id"), "patient_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("total_applications"))
    )
    overall = r.doses.agg(
        F.coalesce(_distinct_with_null("patient_id"), F.lit(0)).cast("long").alias("total_patients_attended"),
        F.coalesce(_distinct_with_null("vaccine_id"), F.lit(0)).cast("long").alias("total_unique_vaccines"),
        F.count_if(F.col("applied_date") == lit_date(as_of)).alias("applications_today"),
    )
    return listed.crossJoin(overall).select(
        "total_applications", "total_patients_attended", "total_unique_vaccines", "applications_today"
    )


def zone_monthly_activity(r: Registry, date_from: date, date_to: date, min_group: int = 10) -> DataFrame:
    """Doses and distinct children per published zone and calendar month."""
    doses = in_range(r.doses, date_from, date_to)
    kept = _zone_stats(doses).filter(F.col("unique_patients") >= min_group).select("zone_name")
    zone = F.col("clinic_location")
    monthly = (
        doses.filter(zone.isNotNull() & (zone != ""))
        .groupBy(zone.alias("zone_name"), F.trunc("applied_date", "month").alias("period_start"))
        .agg(
            F.count(F.lit(1)).alias("doses_applied"),
            F.count_distinct("patient_id").alias("unique_patients"),
        )
    )
    return monthly.join(kept, "zone_name", "left_semi")


def worker_monthly_activity(r: Registry) -> DataFrame:
    """Doses recorded per worker and calendar month, with the worker's role."""
    per_month = (
        r.doses.filter(F.col("worker_id").isNotNull())
        .groupBy("worker_id", F.trunc("applied_date", "month").alias("period_start"))
        .agg(
            F.count(F.lit(1)).alias("doses_applied"),
            F.count_distinct("patient_id").alias("unique_patients"),
        )
    )
    staff = r.staff.select(
        "worker_id", F.coalesce(F.col("role"), F.lit("Sin rol")).alias("role")
    )
    return per_month.join(staff, "worker_id", "left").select(
        "worker_id", "role", "period_start", "doses_applied", "unique_patients"
    )


# log2 of the HLL sketch's bucket count: 2^14 buckets give about 0.8% relative
# standard error on large groups. Small groups stay in the sketch's exact
# coupon-list mode, so a clinic with five children reports five.
SKETCH_LG_K = 14


def reach_sketches(r: Registry, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per clinic location (NULL kept as its own group) and calendar month:
    doses and a mergeable HLL sketch of the children dosed.

    Sketches of disjoint slices merge without loss, so a dashboard can keep
    this table, append new months, and answer reach per clinic, per month or
    per clinic and period by merging sketches instead of rescanning doses.
    """
    return r.doses.groupBy(
        F.col("clinic_location").alias("zone_name"), F.trunc("applied_date", "month").alias("period_start")
    ).agg(
        F.count(F.lit(1)).alias("doses_applied"),
        F.hll_sketch_agg(F.col("patient_id"), lg_k).alias("sketch"),
    )


def _approx_distinct(col: str, lg_k: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_zone_reach(r: Registry, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact doses and approximate distinct children per non-NULL clinic
    location. Each task builds one sketch per clinic and only sketches are
    shuffled, so memory per group is bounded however large a clinic is."""
    zone = F.col("clinic_location")
    return r.doses.filter(zone.isNotNull()).groupBy(zone.alias("zone_name")).agg(
        F.count(F.lit(1)).alias("doses_applied"),
        _approx_distinct("patient_id", lg_k).alias("approx_patients"),
    )


def approx_monthly_reach(r: Registry, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact doses and approximate distinct children per calendar month."""
    return r.doses.groupBy(F.trunc("applied_date", "month").alias("period_start")).agg(
        F.count(F.lit(1)).alias("doses_applied"),
        _approx_distinct("patient_id", lg_k).alias("approx_patients"),
    )


def merged_reach(sketches: DataFrame, key: str) -> DataFrame:
    """Doses and approximate distinct children per ``key`` from a stored
    ``reach_sketches`` table, merging sketches instead of rescanning doses."""
    return sketches.groupBy(key).agg(
        F.sum("doses_applied").cast("long").alias("doses_applied"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("approx_patients"),
    )


def dose_delay_quantiles(r: Registry, date_from: date, date_to: date, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of dose delay per vaccine.

    ``percentile_approx`` keeps a bounded quantile summary per group, so a
    vaccine with a large share of all doses does not gather its values in one
    task; the rank error is at most ``n / accuracy``.
    """
    rows = dose_delay_rows(r, date_from, date_to).filter(F.col("delay_days").isNotNull())
    q = rows.groupBy("vaccine_id").agg(
        F.count(F.lit(1)).alias("delays"),
        F.percentile_approx("delay_days", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "vaccine_id",
        "delays",
        F.col("_q")[0].cast("double").alias("p50_delay"),
        F.col("_q")[1].cast("double").alias("p90_delay"),
    )


def cohort_timeliness(r: Registry, as_of: date, window_days: int = 30) -> DataFrame:
    """Per birth year and schedule step (each label of a catalogued vaccine,
    at its lowest-id step): children for whom the step was due by ``as_of``,
    and those who got a dose with that label no more than ``window_days``
    after the step's ideal date (early doses count as on time).

    Children are counted per birth date first (a few thousand rows), so the
    due counts are a small product of birth dates and steps, not of children
    and steps.
    """
    day = lit_date(as_of)
    steps_small = table_fits(r, "schedule_steps")
    vaccines = r.vaccines.select(F.col("id_vaccine").alias("step_vaccine_id"))
    steps = bounded_broadcast(
        _step_lookup(r).join(bounded_broadcast(vaccines, table_fits(r, "vaccines")), "step_vaccine_id", "left_semi"),
        steps_small,
    )
    births = r.patients.groupBy("birth_date").agg(F.count(F.lit(1)).alias("_born"))
    due = (
        births.crossJoin(steps)
        .filter(F.add_months(F.col("birth_date"), F.col("step_ideal_age_months")) <= day)
        .groupBy(F.year("birth_date").alias("birth_year"), "step_vaccine_id", "step_label")
        .agg(F.sum("_born").alias("due_children"))
    )
    doses = r.doses.filter(F.col("applied_date") <= day).select("patient_id", "vaccine_id", "applied_date", "dose_applied")
    timely = (
        doses.join(r.patients.select("patient_id", "birth_date"), "patient_id")
        .join(steps, (F.col("vaccine_id") == F.col("step_vaccine_id")) & (F.col("dose_applied") == F.col("step_label")))
        .withColumn("_ideal", F.add_months(F.col("birth_date"), F.col("step_ideal_age_months")))
        .filter((F.col("_ideal") <= day) & (F.datediff(F.col("applied_date"), F.col("_ideal")) <= window_days))
        .select("patient_id", "birth_date", "step_vaccine_id", "step_label")
        .distinct()
        .groupBy(F.year("birth_date").alias("birth_year"), "step_vaccine_id", "step_label")
        .agg(F.count(F.lit(1)).alias("timely_children"))
    )
    out = due.join(timely, ["birth_year", "step_vaccine_id", "step_label"], "left")
    timely_n = F.coalesce(F.col("timely_children"), F.lit(0)).cast("long")
    return out.select(
        F.col("birth_year").cast("int").alias("birth_year"),
        F.col("step_vaccine_id").alias("vaccine_id"),
        F.col("step_label").alias("dose_number"),
        F.col("due_children").cast("long").alias("due_children"),
        timely_n.alias("timely_children"),
        percent(timely_n, F.col("due_children")).alias("timely_percent"),
    )
