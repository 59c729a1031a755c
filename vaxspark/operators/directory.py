"""Directories, lookups and search over children, guardians, staff and the
vaccine catalogue.

Orderings that number every row of a large table (children, staff) use the
distributed sequence numbering in ``functions.plan`` instead of a window over
one partition; catalogue tables (vaccines) are small and size-checked.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxspark.functions.columns import (
    completed_months,
    join_names,
    like_to_regex,
    lit_date,
    padded_code,
    strip_ws,
)
from vaxspark.functions.plan import with_sequence
from vaxspark.sources.registry import Registry

NO_GUARDIAN = "Sin tutor"
NO_PHONE = "Sin teléfono"
NO_ALLERGIES = "Ninguna"
NO_ROLE = "Sin rol"
PATIENT_RISK = "bajo"


def _py_strip_lower(term: str | None) -> str:
    return (term or "").strip().lower()


def patient_ages(r: Registry, as_of: date) -> DataFrame:
    """Completed age in months and years of every child on ``as_of``."""
    months = completed_months(lit_date(as_of), F.col("birth_date"))
    return r.patients.select(
        "patient_id",
        months.alias("age_months"),
        F.floor(months / 12).cast("int").alias("age_years"),
    )


def vaccine_catalog(r: Registry) -> DataFrame:
    """The catalogue ordered by name then id (a small, fixed-size table)."""
    order = Window.orderBy(F.col("name").asc_nulls_last(), F.col("id_vaccine"))
    return r.vaccines.select(
        "id_vaccine", "name", "inventory", "manufacturer", "description",
        "min_age_months", "max_age_months",
        F.row_number().over(order).cast("int").alias("seq"),
    )


def _initials() -> Column:
    last = F.col("lastname")
    return F.concat_ws(
        "",
        F.upper(F.substring(F.col("name"), 1, 1)),
        F.when(last.isNotNull() & (last != ""), F.upper(F.substring(last, 1, 1))),
    )


def staff_directory(r: Registry) -> DataFrame:
    """Staff grouped by role with initials and employee codes."""
    cards = r.staff.select(
        "worker_id", "name",
        F.coalesce(F.col("lastname"), F.lit("")).alias("lastname"),
        F.coalesce(F.col("role"), F.lit(NO_ROLE)).alias("role"),
        "mail",
        _initials().alias("initials"),
        padded_code("EMP", F.col("worker_id")).alias("code"),
        F.col("role").alias("_role_raw"),
    )
    ordered = with_sequence(
        cards,
        [F.col("_role_raw").asc_nulls_last(), F.col("name").asc_nulls_last(), F.col("worker_id").asc()],
    )
    return ordered.withColumn("seq", F.col("seq").cast("int")).drop("_role_raw")


def name_or_id_filter(r: Registry, term: str | None) -> DataFrame:
    """Children whose id equals the term or whose full name contains it."""
    t = _py_strip_lower(term)
    full = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    rows = r.patients.select("patient_id", full.alias("full_name"))
    if not t:
        return rows
    return rows.filter(
        (F.col("patient_id").cast("string") == F.lit(t)) | (F.instr(F.lower(F.col("full_name")), F.lit(t)) > 0)
    )


def staff_card_text() -> Column:
    return F.concat_ws(
        " ",
        F.col("name"),
        F.col("lastname"),
        padded_code("EMP", F.col("worker_id")),
        F.coalesce(F.col("role"), F.lit(NO_ROLE)),
        F.col("mail"),
    )


def text_filter(r: Registry, term: str | None) -> DataFrame:
    """Staff cards whose displayed text contains the term, ignoring case."""
    t = _py_strip_lower(term)
    cards = r.staff.select("worker_id", staff_card_text().alias("card_text"))
    if not t:
        return cards
    return cards.filter(F.instr(F.lower(F.col("card_text")), F.lit(t)) > 0)


def staff_identifier_match(r: Registry, identifiers: DataFrame) -> DataFrame:
    """Match sign-in identifiers (column ``identifier``) to staff by mail or
    name, ignoring case; mail matches rank first, then lower worker id.

    Both sides are keyed by the lower-cased text and equi-joined, so the
    matching is one shuffle however many identifiers arrive.
    """
    idents = (
        identifiers.select(strip_ws(F.col("identifier")).alias("identifier"))
        .filter(F.col("identifier") != "")
        .distinct()
        .withColumn("_key", F.lower(F.col("identifier")))
    )
    by_mail = r.staff.select(
        "worker_id", F.lower(F.col("mail")).alias("_key"), F.lit(0).alias("_prio")
    )
    by_name = r.staff.select(
        "worker_id", F.lower(F.col("name")).alias("_key"), F.lit(1).alias("_prio")
    )
    keys = by_mail.unionByName(by_name).filter(F.col("_key").isNotNull())
    matched = (
        idents.join(keys, "_key")
        .groupBy("identifier", "worker_id")
        .agg(F.min("_prio").alias("_prio"))
    )
    rank = Window.partitionBy("identifier").orderBy("_prio", "worker_id")
    return matched.select(
        "identifier", "worker_id",
        F.when(F.col("_prio") == 0, "mail").otherwise("name").alias("matched_on"),
        F.row_number().over(rank).cast("int").alias("rank"),
    )


def _guardian_fields(prefix: str = "g_") -> list[Column]:
    exists = F.col(f"{prefix}guardian_id").isNotNull()
    number = F.col(f"{prefix}number")
    guardian = F.when(exists, join_names(F.col(f"{prefix}name"), F.col(f"{prefix}lastname"))).otherwise(
        F.lit(NO_GUARDIAN)
    )
    contact = F.when(exists & number.isNotNull() & (number != 0), number.cast("string")).otherwise(
        F.lit(NO_PHONE)
    )
    return [guardian.alias("guardian"), contact.alias("contact")]


def _guardians(r: Registry, prefix: str = "g_") -> DataFrame:
    return r.guardians.select(
        *[F.col(c).alias(prefix + c) for c in ("guardian_id", "name", "lastname", "number")]
    )


def _allergies() -> Column:
    a = F.col("allergies")
    return F.when(a.isNull() | (a == ""), F.lit(NO_ALLERGIES)).otherwise(a)


def _directory_rows(r: Registry) -> DataFrame:
    """Children left-joined to their links and guardians: one row per link,
    or one row with NULL link for a child without any."""
    links = r.guardianships.select("relation_id", "patient_id", F.col("guardian_id").alias("link_guardian_id"))
    return (
        r.patients.join(links, "patient_id", "left")
        .join(_guardians(r), F.col("link_guardian_id") == F.col("g_guardian_id"), "left")
    )


def patient_directory(r: Registry) -> DataFrame:
    """One row per child and guardian link with contact and allergies."""
    return _directory_rows(r).select(
        "patient_id", "relation_id",
        join_names(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "birth_date", *_guardian_fields(), "blood_type",
        _allergies().alias("allergies"),
        F.lit(PATIENT_RISK).alias("risk"),
    )


def patient_profile(r: Registry, as_of: date) -> DataFrame:
    """One profile row per child, with the guardian of the lowest link id."""
    first_link = r.guardianships.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.min_by("guardian_id", "relation_id").alias("link_guardian_id")
    )
    rows = r.patients.join(first_link, "patient_id", "left").join(
        _guardians(r), F.col("link_guardian_id") == F.col("g_guardian_id"), "left"
    )
    months = completed_months(lit_date(as_of), F.col("birth_date"))
    return rows.select(
        "patient_id",
        join_names(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "birth_date",
        F.floor(months / 12).cast("int").alias("age_years"),
        *_guardian_fields(), "blood_type",
        _allergies().alias("allergies"),
        F.lit(PATIENT_RISK).alias("risk"),
    )


def recent_patients(r: Registry, as_of: date, k: int = 5) -> DataFrame:
    """The newest registrations with guardian and age; the limit counts
    directory rows, so a child with two guardians fills two places."""
    months = completed_months(lit_date(as_of), F.col("birth_date"))
    # Every child fills at least one place, so the k newest are enough.
    newest = r.patients.orderBy(F.col("created_at").desc_nulls_first(), F.col("patient_id").desc()).limit(k)
    rows = _directory_rows(r.replace(patients=newest)).select(
        "patient_id", "first_name", "last_name",
        _guardian_fields()[0],
        F.floor(months / 12).cast("int").alias("age_years"),
        "blood_type", _allergies().alias("allergies"),
        "created_at", "relation_id",
    )
    order = [
        F.col("created_at").desc_nulls_first(),
        F.col("patient_id").desc(),
        F.col("relation_id").asc_nulls_first(),
    ]
    top = rows.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "patient_id", "first_name", "last_name", "guardian", "age_years", "blood_type", "allergies",
    )


def low_stock(r: Registry, k: int = 4) -> DataFrame:
    """The ``k`` vaccines with least stock, unknown stock last."""
    order = [F.col("inventory").asc_nulls_last(), F.col("id_vaccine").asc()]
    top = r.vaccines.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id_vaccine", "name", "inventory",
    )


ENTITIES = ("patient_recent", "patient", "vaccine", "staff")


def entity_index(r: Registry, entity: str) -> DataFrame:
    """Ordered id and name list of one entity for pickers."""
    if entity == "patient_recent":
        base = r.patients.select(F.col("patient_id").alias("id"), F.col("first_name").alias("name"), "created_at")
        order = [F.col("created_at").desc_nulls_first(), F.col("id").desc()]
    elif entity == "patient":
        base = r.patients.select(F.col("patient_id").alias("id"), F.col("first_name").alias("name"))
        order = [F.col("name").asc_nulls_last(), F.col("id").asc()]
    elif entity == "vaccine":
        base = r.vaccines.select(F.col("id_vaccine").alias("id"), "name")
        order = [F.col("name").asc_nulls_last(), F.col("id").asc()]
    elif entity == "staff":
        base = r.staff.select(F.col("worker_id").alias("id"), "name")
        order = [F.col("name").asc_nulls_last(), F.col("id").asc()]
    else:
        raise ValueError(f"entity must be one of {ENTITIES}")
    numbered = with_sequence(base, order)
    return numbered.select(F.lit(entity).alias("entity"), "id", "name", F.col("seq").cast("int").alias("seq"))


SEARCH_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("subtitle", T.StringType()),
    T.StructField("rank", T.IntegerType()),
])


def global_search(r: Registry, q: str | None, k: int = 5) -> DataFrame:
    """Children, vaccines and staff whose names, mail or id contain ``q``
    (LIKE semantics: ``%`` and ``_`` are wildcards, backslash escapes), the
    first ``k`` of each kind by name."""
    term = (q or "").strip()
    spark = r.spark
    if not term:
        return spark.createDataFrame([], SEARCH_SCHEMA)
    pattern = like_to_regex(term.lower())

    def hit(*texts: Column) -> Column:
        cond = F.lit(False)
        for t in texts:
            cond = cond | F.coalesce(F.lower(t).rlike(pattern), F.lit(False))
        return cond

    def first_k(df: DataFrame, kind: str, order_col: str) -> DataFrame:
        order = [F.col(order_col).asc_nulls_last(), F.col("id").asc()]
        top = df.orderBy(*order).limit(k)
        return top.select(
            F.lit(kind).alias("type"), "id", "title", "subtitle",
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        )

    p = r.patients
    children = p.filter(
        hit(
            F.col("first_name"), F.col("last_name"),
            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")),
            F.col("patient_id").cast("string"),
        )
    ).select(
        F.col("patient_id").alias("id"),
        "first_name",
        strip_ws(F.concat_ws(" ", strip_ws(F.col("first_name")), strip_ws(F.col("last_name")))).alias("title"),
        F.concat(F.lit("ID "), F.col("patient_id").cast("string")).alias("subtitle"),
    )
    v = r.vaccines
    vaccines = v.filter(hit(F.col("name"), F.col("id_vaccine").cast("string"))).select(
        F.col("id_vaccine").alias("id"),
        "name",
        strip_ws(F.col("name")).alias("title"),
        F.concat(F.lit("ID "), F.col("id_vaccine").cast("string")).alias("subtitle"),
    )
    s = r.staff
    staff = s.filter(
        hit(
            F.col("name"), F.col("lastname"),
            F.concat(F.col("name"), F.lit(" "), F.col("lastname")),
            F.col("mail"), F.col("worker_id").cast("string"),
        )
    ).select(
        F.col("worker_id").alias("id"),
        "name",
        strip_ws(F.concat_ws(" ", strip_ws(F.col("name")), strip_ws(F.col("lastname")))).alias("title"),
        F.concat(
            F.coalesce(F.col("role"), F.lit(NO_ROLE)), F.lit(" - "), F.coalesce(F.col("mail"), F.lit("Sin correo"))
        ).alias("subtitle"),
    )
    return (
        first_k(children, "paciente", "first_name")
        .unionByName(first_k(vaccines, "vacuna", "name"))
        .unionByName(first_k(staff, "personal", "name"))
    )


def staff_by_role(r: Registry) -> DataFrame:
    """Head count per role as stored, missing roles as 'Sin rol'."""
    return r.staff.groupBy(F.coalesce(F.col("role"), F.lit(NO_ROLE)).alias("role")).agg(
        F.count(F.lit(1)).alias("members")
    )


def guardian_children(r: Registry) -> DataFrame:
    """Per guardian: contact number and the registered children linked."""
    links = (
        r.guardianships.select("guardian_id", "patient_id")
        .join(r.guardians.select("guardian_id"), "guardian_id", "left_semi")
        .join(r.patients.select("patient_id"), "patient_id", "left_semi")
        .distinct()
        .groupBy("guardian_id")
        .agg(F.array_sort(F.collect_list("patient_id")).alias("patient_ids"))
    )
    number = F.col("number")
    return r.guardians.join(links, "guardian_id", "left").select(
        "guardian_id",
        join_names(F.col("name"), F.col("lastname")).alias("full_name"),
        F.when(number.isNotNull() & (number != 0), number.cast("string")).alias("contact"),
        F.when(F.col("patient_ids").isNull(), F.lit(0)).otherwise(F.size("patient_ids")).cast("long").alias("children"),
        F.coalesce(F.col("patient_ids"), F.array().cast("array<bigint>")).alias("patient_ids"),
    )


def guardian_contact_quality(r: Registry) -> DataFrame:
    """Guardians whose phone cannot be used for reminders (missing, zero, or
    not ten digits), with how many registered children they are linked to."""
    number = F.col("number")
    digits = F.length(F.abs(number).cast("string"))
    issue = (
        F.when(number.isNull(), F.lit("missing"))
        .when(number == 0, F.lit("zero"))
        .when((number < 0) | (digits != 10), F.lit("not_ten_digits"))
    )
    children = (
        r.guardianships.select("guardian_id", "patient_id")
        .join(r.patients.select("patient_id"), "patient_id", "left_semi")
        .groupBy("guardian_id")
        .agg(F.count_distinct("patient_id").alias("children"))
    )
    flagged = r.guardians.select(
        "guardian_id", join_names(F.col("name"), F.col("lastname")).alias("full_name"), "number",
        issue.alias("issue"),
    ).filter(F.col("issue").isNotNull())
    return flagged.join(children, "guardian_id", "left").select(
        "guardian_id", "full_name", "number", "issue",
        F.coalesce(F.col("children"), F.lit(0)).cast("long").alias("children"),
    )
