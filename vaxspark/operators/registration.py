"""Validated registration of raw forms: vaccines, staff, beacons, children
with their guardians, and back-entered doses.

Every job takes the raw ``form_submissions`` (copies of a submission id count
once), judges each submission and returns one outcome row per submission
plus the rows to append to the registry. Where a submission's fate depends
on earlier ones (a mail or token already taken, a guardian created by an
earlier child, stock and schedule counts), the dependency is resolved with
aggregations per group (first accepted id per mail, token or national id)
and range-partitioned sequences, never by collecting a group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxspark.functions import forms as fm
from vaxspark.functions.columns import blank_to_null, digits_only, strip_ws
from vaxspark.functions.plan import bounded_broadcast, group_rank, table_fits
from vaxspark.operators.changes import append_with_ids
from vaxspark.operators.dosing import pair_history
from vaxspark.operators.integrity import BEACON_STATES, BLOOD_TYPES, GENDERS, ROLES
from vaxspark.operators.schedule import sequence_lookup
from vaxspark.session import work_root
from vaxspark.sources.registry import Registry

DEFAULT_BLOOD_TYPE = "O+"
DEFAULT_BEACON_STATE = "Online"
MAX_LONG_DIGITS = "9223372036854775807"


def _parse_date(col: Column) -> Column:
    """A real calendar date written yyyy-M-d, else NULL."""
    return F.try_to_date(col, "yyyy-M-d")


def _status(reason: Column) -> Column:
    return F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))


# ---------------------------------------------------------------- vaccines

def register_vaccines(r: Registry, submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate vaccine forms. Returns (outcomes, new catalogue rows with
    their submission_id)."""
    subs = fm.forms_of(submissions, "vaccine")
    v = F.col("v")
    name = fm.text(v, "name")
    reason = F.when(~F.col("valid_json"), F.lit("invalid_json")).when(
        name.isNull() | (name == ""), F.lit("missing_field")
    )
    ok = reason.isNull()

    def as_int(path: str) -> Column:
        return fm.whole_number(v, path, signed_text=True).try_cast("int")

    values = {
        "name": strip_ws(name),
        "inventory": F.coalesce(as_int("inventory"), F.lit(0)),
        "manufacturer": blank_to_null(fm.text(v, "manufacturer")),
        "description": blank_to_null(fm.text(v, "description")),
        "min_age_months": as_int("min_age_months"),
        "max_age_months": as_int("max_age_months"),
    }
    outcomes = subs.select(
        "submission_id", _status(reason).alias("status"), reason.alias("reason"),
        *[F.when(ok, col).alias(key) for key, col in values.items()],
    )
    accepted = outcomes.filter(F.col("status") == "accepted")
    new_rows = append_with_ids(
        r.vaccines, accepted.select("submission_id", *values.keys()), "id_vaccine", [F.col("submission_id")]
    ).select(*r.vaccines.columns, "submission_id")
    return outcomes, new_rows


# ------------------------------------------------------------------ staff

def register_staff(r: Registry, submissions: DataFrame, roles: list[str] = ROLES) -> tuple[DataFrame, DataFrame]:
    """Validate staff forms: required fields, mail not taken (case-sensitive,
    also by an earlier accepted form), date and role. Returns (outcomes, new
    staff rows with their submission_id)."""
    subs = fm.forms_of(submissions, "staff")
    v = F.col("v")
    fields = ["name", "lastname", "birth_date", "role", "curp", "address", "mail"]
    trimmed = subs.select(
        "submission_id", "valid_json",
        *[F.coalesce(strip_ws(fm.text(v, f)), F.lit("")).alias(f) for f in fields],
    )
    missing = F.lit(False)
    for f in ["name", "lastname", "birth_date", "role", "mail"]:
        missing = missing | (F.col(f) == "")
    birth = _parse_date(F.col("birth_date"))
    role_ok = F.col("role").isin(roles)
    checked = trimmed.select(
        "*",
        missing.alias("_missing"),
        birth.alias("_birth"),
        role_ok.alias("_role_ok"),
    )
    static_ok = F.col("valid_json") & ~F.col("_missing") & F.col("_birth").isNotNull() & F.col("_role_ok")
    taken = r.staff.select(F.col("mail").alias("mail")).filter(F.col("mail").isNotNull()).distinct()
    first_ok = checked.filter(static_ok).groupBy("mail").agg(F.min("submission_id").alias("_first_ok"))
    joined = (
        checked.join(first_ok, "mail", "left")
        .join(taken.withColumn("_taken", F.lit(True)), "mail", "left")
    )
    duplicate = F.col("_taken").isNotNull() | (
        F.col("_first_ok").isNotNull() & (F.col("submission_id") > F.col("_first_ok"))
    )
    reason = (
        F.when(~F.col("valid_json"), F.lit("invalid_json"))
        .when(F.col("_missing"), F.lit("missing_field"))
        .when(duplicate, F.lit("duplicate_mail"))
        .when(F.col("_birth").isNull(), F.lit("invalid_date"))
        .when(~F.col("_role_ok"), F.lit("invalid_role"))
    )
    judged = joined.withColumn("reason", reason)
    outcomes = judged.select("submission_id", _status(F.col("reason")).alias("status"), "reason")
    accepted = judged.filter(F.col("reason").isNull()).select(
        "submission_id", "name", "lastname", "role", "mail",
        F.when(F.col("curp") != "", F.col("curp")).alias("curp"),
        F.when(F.col("address") != "", F.col("address")).alias("address"),
        F.col("_birth").alias("birth_date"),
        F.lit(None).cast("timestamp").alias("created_at"),
    )
    new_rows = append_with_ids(r.staff, accepted, "worker_id", [F.col("submission_id")]).select(*r.staff.columns, "submission_id")
    return outcomes, new_rows


# ---------------------------------------------------------------- beacons

def register_beacons(r: Registry, submissions: DataFrame, children: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate beacon forms for known children; status defaults to Online.
    Returns (outcomes with stored values, new beacon rows with their
    submission_id). ``children`` (patient_id, since) also says from which
    submission on a child is known (NULL: always); by default it is the
    registry's children."""
    subs = fm.forms_of(submissions, "beacon")
    v = F.col("v")
    uuid = fm.text(v, "uuid")
    ints = {k: fm.whole_number(v, k, signed_text=False) for k in ("major", "minor", "patient_id")}
    present = {k: fm.text(v, k).isNotNull() for k in ("uuid", "major", "minor", "patient_id")}
    # Digits beyond a long are a whole number too, but no child has that id.
    too_long = F.coalesce(fm.text(v, "patient_id").rlike(r"\A[0-9]{19,}\z"), F.lit(False))
    estado = F.coalesce(fm.text(v, "estado"), F.lit(DEFAULT_BEACON_STATE))
    parsed = subs.select(
        "submission_id", "valid_json",
        uuid.alias("uuid"),
        ints["major"].try_cast("int").alias("major"),
        ints["minor"].try_cast("int").alias("minor"),
        ints["patient_id"].alias("patient_id"),
        fm.text(v, "lugar").alias("lugar"),
        estado.alias("estado"),
        (present["uuid"] & present["major"] & present["minor"] & present["patient_id"]).alias("_present"),
        (ints["major"].isNotNull() & ints["minor"].isNotNull() & (ints["patient_id"].isNotNull() | too_long)
         & ints["major"].try_cast("int").isNotNull() & ints["minor"].try_cast("int").isNotNull()).alias("_numbers"),
    )
    if children is None:
        children = r.patients.select("patient_id", F.lit(None).cast("long").alias("since"))
    known = children.select("patient_id", F.coalesce("since", F.lit(-1)).alias("_since"))
    joined = parsed.join(known, "patient_id", "left").withColumn("_known", F.coalesce(F.col("_since") < F.col("submission_id"), F.lit(False)))
    reason = (
        F.when(~F.col("valid_json"), F.lit("invalid_json"))
        .when(~F.col("_present"), F.lit("missing_field"))
        .when(~F.col("_numbers"), F.lit("invalid_value"))
        .when(~F.col("_known"), F.lit("unknown_patient"))
        .when(~F.col("estado").isin(BEACON_STATES), F.lit("constraint"))
    )
    ok = reason.isNull()
    cols = ["uuid", "major", "minor", "lugar", "estado", "patient_id"]
    outcomes = joined.select(
        "submission_id", _status(reason).alias("status"), reason.alias("reason"),
        *[F.when(ok, F.col(c)).alias(c) for c in cols],
    )
    accepted = outcomes.filter(F.col("status") == "accepted").select("submission_id", *cols)
    new_rows = append_with_ids(r.beacons, accepted, "id_beacon", [F.col("submission_id")]).select(*r.beacons.columns, "submission_id")
    return outcomes, new_rows


# --------------------------------------------------------------- children

def _settled(forms: DataFrame) -> DataFrame:
    """Add ``_taken`` (an earlier accepted form holds the token), ``_creates``
    (the form's guardian doesn't exist yet) and ``_acc``, whether it is accepted.

    A form's fate depends on earlier accepted ones that share its token or the
    national id of its guardian. Each round judges all forms by what the last
    one accepted, with one aggregation for each of the two. What depends on k
    others is right after k + 1 rounds, so once nothing changes all are right.
    """
    sid = F.col("submission_id")
    now = forms.withColumn("_acc", F.col("_static").isNull())
    while True:
        tokens = now.where("_acc and nfc_token is not null").groupBy("nfc_token").agg(F.min("submission_id").alias("_token_first"))
        guardians = now.where("_acc and _linked and g_curp is not null").groupBy("g_curp").agg(F.min("submission_id").alias("_curp_first"))
        known = F.col("_known_guardian").isNotNull() | F.coalesce(F.col("_curp_first") < sid, F.lit(False))
        judged = (
            now.withColumnRenamed("_acc", "_before").join(tokens, "nfc_token", "left").join(guardians, "g_curp", "left")
            .withColumn("_taken", F.coalesce(F.col("_token_first") < sid, F.lit(False)))
            .withColumn("_creates", F.col("_linked") & (F.col("g_curp").isNull() | ~known))
            .withColumn("_acc", F.col("_static").isNull() & ~F.col("_taken") & ~(F.col("_creates") & F.col("_overflow")))
            .checkpoint(eager=True)
        )
        if judged.where("_acc <> _before").isEmpty():
            return judged
        now = judged.select(*forms.columns, "_acc")


def register_patients(r: Registry, submissions: DataFrame) -> dict[str, DataFrame]:
    """Validate child forms, reuse or create guardians by national id and link
    them. Returns outcomes, new patients, new guardians, new links and the
    rejected submissions with their raw body.

    A submission is accepted when its own checks pass (required fields, a
    real birth date, allowed gender and blood type, a token no registered
    child holds), no earlier accepted submission has the same token, and the
    phone of a guardian to be created fits a 64-bit integer. A linked guardian
    is reused when its national id belongs to a guardian or to one created by
    an earlier accepted submission, else created; only then its phone is read.
    """
    work_root(r.spark)
    subs = fm.forms_of(submissions, "patient")
    v = F.col("v")
    req = {f: fm.text(v, f) for f in ("first_name", "last_name", "birth_date", "gender")}
    missing = F.lit(False)
    for col in req.values():
        missing = missing | col.isNull() | (col == "")
    blood = F.coalesce(blank_to_null(fm.text(v, "blood_type")), F.lit(DEFAULT_BLOOD_TYPE))
    token = blank_to_null(fm.text(v, "nfc_token"))
    t_name = blank_to_null(fm.text(v, "tutor.name"))
    t_last = blank_to_null(fm.text(v, "tutor.lastname"))
    t_curp = blank_to_null(fm.text(v, "tutor.curp"))
    phone_text = blank_to_null(fm.text(v, "tutor.number"))
    phone_digits = F.regexp_replace(digits_only(F.coalesce(phone_text, F.lit(""))), "^0+", "")
    overflow = (F.length(phone_digits) > 19) | (
        (F.length(phone_digits) == 19) & (phone_digits > F.lit(MAX_LONG_DIGITS))
    )
    parsed = subs.select(
        "submission_id", "valid_json",
        req["first_name"].alias("first_name"),
        req["last_name"].alias("last_name"),
        _parse_date(req["birth_date"]).alias("birth_date"),
        req["gender"].alias("gender"),
        blood.alias("blood_type"),
        token.alias("nfc_token"),
        blank_to_null(fm.text(v, "allergies")).alias("allergies"),
        blank_to_null(fm.text(v, "notes")).alias("notes"),
        missing.alias("_missing"),
        (t_name.isNotNull() | t_last.isNotNull()).alias("_linked"),
        t_name.alias("g_name"), t_last.alias("g_lastname"), t_curp.alias("g_curp"),
        F.when(digits_only(F.coalesce(phone_text, F.lit(""))) != "",
               digits_only(phone_text)).alias("_phone_digits"),
        F.coalesce(overflow, F.lit(False)).alias("_overflow"),
        blank_to_null(fm.text(v, "tutor.mail")).alias("g_mail"),
        blank_to_null(fm.text(v, "tutor.address")).alias("g_address"),
    )
    held = r.patients.select(F.col("nfc_token")).filter(F.col("nfc_token").isNotNull()).distinct()
    known_curp = r.guardians.filter(F.col("curp").isNotNull()).groupBy("curp").agg(
        F.min("guardian_id").alias("_known_guardian")
    ).withColumnRenamed("curp", "g_curp")
    base = (
        parsed.join(held.withColumn("_held", F.lit(True)), "nfc_token", "left")
        .join(known_curp, "g_curp", "left")
    )
    static_reason = (
        F.when(~F.col("valid_json"), F.lit("invalid_json"))
        .when(F.col("_missing"), F.lit("missing_field"))
        .when(F.col("birth_date").isNull(), F.lit("invalid_date"))
        .when(~F.col("gender").isin(GENDERS) | ~F.col("blood_type").isin(BLOOD_TYPES), F.lit("constraint"))
        .when(F.col("_held").isNotNull(), F.lit("constraint"))
    )
    base = base.withColumn("_static", static_reason).checkpoint(eager=True)
    action = F.when(F.col("_acc") & F.col("_linked"), F.when(F.col("_creates"), F.lit("created")).otherwise(F.lit("reused")))
    judged = (
        _settled(base)
        .withColumn("reason", F.coalesce(F.col("_static"), F.when(~F.col("_acc"), F.lit("constraint"))))
        .withColumn("guardian_action", action)
    )
    outcomes = judged.select(
        "submission_id", _status(F.col("reason")).alias("status"), "reason", "guardian_action"
    )
    accepted = judged.filter(F.col("reason").isNull())

    patients = append_with_ids(
        r.patients,
        accepted.select(
            "submission_id", "first_name", "last_name", "birth_date", "blood_type", "gender",
            "nfc_token", "allergies", "notes", F.lit(None).cast("timestamp").alias("created_at"),
        ),
        "patient_id", [F.col("submission_id")],
    )
    created = append_with_ids(
        r.guardians,
        accepted.filter(F.col("guardian_action") == "created").select(
            "submission_id",
            F.col("g_name").alias("name"), F.col("g_lastname").alias("lastname"), F.col("g_curp").alias("curp"),
            F.col("_phone_digits").try_cast("long").alias("number"),
            F.col("g_mail").alias("mail"), F.col("g_address").alias("address"),
            F.lit(None).cast("string").alias("estado_civil"), F.lit(None).cast("string").alias("notes"),
        ),
        "guardian_id", [F.col("submission_id")],
    )
    # Reused guardians: an existing one, or the one created by the earliest
    # accepted submission with the same national id.
    created_by_curp = created.filter(F.col("curp").isNotNull()).groupBy("curp").agg(
        F.min_by("guardian_id", "submission_id").alias("_created_guardian")
    ).withColumnRenamed("curp", "g_curp")
    links = (
        accepted.filter(F.col("guardian_action").isNotNull())
        .join(patients.select("submission_id", "patient_id"), "submission_id")
        .join(created.select("submission_id", F.col("guardian_id").alias("_own_guardian")), "submission_id", "left")
        .join(created_by_curp, "g_curp", "left")
        .select(
            "submission_id", "patient_id",
            F.coalesce(F.col("_own_guardian"), F.col("_known_guardian"), F.col("_created_guardian")).alias("guardian_id"),
        )
    )
    links = append_with_ids(r.guardianships, links, "relation_id", [F.col("submission_id")])
    return {
        "outcomes": outcomes,
        "patients": patients.select(*r.patients.columns, "submission_id"),
        "guardians": created.select(*r.guardians.columns),
        "guardianships": links.select(*r.guardianships.columns),
        "rejected": judged.filter(F.col("reason").isNotNull()).join(
            subs.select("submission_id", "body"), "submission_id"
        ).select("submission_id", "reason", "body"),
    }


# ------------------------------------------------------- back-entered doses

def parse_dose_entries(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The back-entry forms, and their fields as typed columns."""
    subs = fm.forms_of(submissions, "dose_entry")
    v = F.col("v")
    field = {f: strip_ws(fm.text(v, f)) for f in
             ("patient_id", "vaccine_id", "worker_id", "applied_date", "lot_number", "clinic_location")}

    def blank(c: Column) -> Column:
        return c.isNull() | (c == "")

    def as_id(c: Column) -> Column:
        return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("long"))

    parsed = subs.select(
        "submission_id", "valid_json",
        (blank(field["patient_id"]) | blank(field["vaccine_id"]) | blank(field["applied_date"])).alias("_missing"),
        _parse_date(field["applied_date"]).alias("applied_date"),
        as_id(field["patient_id"]).alias("patient_id"),
        as_id(field["vaccine_id"]).alias("vaccine_id"),
        F.when(~blank(field["worker_id"]), F.lit(True)).otherwise(F.lit(False)).alias("_has_worker"),
        as_id(field["worker_id"]).alias("worker_id"),
        F.when(~blank(field["lot_number"]), field["lot_number"]).alias("lot_number"),
        F.when(~blank(field["clinic_location"]), field["clinic_location"]).alias("clinic_location"),
    )
    return subs, parsed


def record_doses(r: Registry, submissions: DataFrame) -> dict[str, DataFrame]:
    """Judge back-entry dose forms in submission order. Age and interval are
    not checked and the typed label is ignored: an accepted dose takes the
    schedule's next label by count. Returns outcomes, new doses and the
    vaccines with reduced stock."""
    work_root(r.spark)
    subs, parsed = parse_dose_entries(submissions)
    vaccines_small = table_fits(r, "vaccines")
    steps_small = table_fits(r, "schedule_steps")
    vaccines = bounded_broadcast(
        r.vaccines.select(F.col("id_vaccine").alias("vaccine_id"), F.col("inventory").alias("stock"),
                          F.lit(True).alias("_v_known")),
        vaccines_small,
    )
    steps = bounded_broadcast(
        r.schedule_steps.groupBy("vaccine_id").agg(F.count(F.lit(1)).alias("steps")), steps_small
    )
    history = pair_history(r, parsed).withColumnRenamed("cnt", "cnt0").drop("last_date")
    ctx = (
        parsed.join(r.patients.select("patient_id", F.lit(True).alias("_p_known")), "patient_id", "left")
        .join(vaccines, "vaccine_id", "left")
        .join(steps, "vaccine_id", "left")
        .join(history, ["patient_id", "vaccine_id"], "left")
        .join(r.staff.select("worker_id", F.lit(True).alias("_w_known")), "worker_id", "left")
        .withColumn("steps", F.coalesce(F.col("steps"), F.lit(0)))
        .withColumn("cnt0", F.coalesce(F.col("cnt0"), F.lit(0)))
    )
    static = (
        F.when(~F.col("valid_json"), F.lit("invalid_json"))
        .when(F.col("_missing"), F.lit("missing_field"))
        .when(F.col("applied_date").isNull(), F.lit("invalid_date"))
        .when(F.col("_p_known").isNull(), F.lit("unknown_patient"))
        .when(F.col("_v_known").isNull(), F.lit("unknown_vaccine"))
    )
    worker_ok = ~F.col("_has_worker") | F.col("_w_known").isNotNull()
    ctx = ctx.withColumn("_static", static).withColumn("_worker_ok", worker_ok).checkpoint(eager=True)
    cands = ctx.filter(F.col("_static").isNull())
    # Pass 1 per pair (stock ignored): the first (steps - cnt0) candidates
    # with a valid worker are accepted; the key of the last one tells later
    # candidates that the schedule is complete.
    ok_ranked = group_rank(cands.filter(F.col("_worker_ok")), ["patient_id", "vaccine_id"], [F.col("submission_id")], "_prank")
    ok_ranked = ok_ranked.withColumn("_tent", F.col("cnt0") + F.col("_prank") < F.col("steps")).checkpoint(eager=True)
    last_ok = ok_ranked.filter(F.col("cnt0") + F.col("_prank") == F.col("steps") - 1).select(
        "patient_id", "vaccine_id", F.col("submission_id").alias("_last_ok"))
    # Pass 2 per vaccine: the stock cut-off over tentative acceptances.
    tent = ok_ranked.filter(F.col("_tent"))
    stock_ranked = group_rank(tent.select("submission_id", "vaccine_id", "stock"), ["vaccine_id"], [F.col("submission_id")], "_vrank")
    last_stock = stock_ranked.filter(F.col("stock").isNotNull() & (F.col("_vrank") == F.col("stock") - 1)).select(
        "vaccine_id", F.col("submission_id").alias("_last_stock"))
    seq = sequence_lookup(r).select(
        F.col("seq_vaccine_id").alias("_sv"), F.col("seq_position").alias("_sp"), F.col("next_label").alias("dose_label")
    )
    judged = (
        ctx.join(ok_ranked.select("submission_id", "_prank", "_tent"), "submission_id", "left")
        .join(last_ok, ["patient_id", "vaccine_id"], "left")
        .join(bounded_broadcast(last_stock, vaccines_small), "vaccine_id", "left")
        .join(stock_ranked.select("submission_id", "_vrank"), "submission_id", "left")
    )
    stock = F.col("stock")
    exhausted = stock.isNotNull() & (
        (stock <= 0) | (F.col("_last_stock").isNotNull() & (F.col("submission_id") > F.col("_last_stock")))
    )
    complete = (F.col("cnt0") >= F.col("steps")) | (
        F.col("_last_ok").isNotNull() & (F.col("submission_id") > F.col("_last_ok"))
    )
    reason = F.coalesce(
        F.col("_static"),
        F.when(exhausted, F.lit("out_of_stock")),
        F.when(complete, F.lit("schedule_complete")),
        F.when(~F.col("_worker_ok"), F.lit("unknown_worker")),
    )
    judged = judged.withColumn("reason", reason).join(
        seq, (F.col("vaccine_id") == F.col("_sv")) & (F.col("_sp") == F.col("cnt0") + F.col("_prank") + 1), "left"
    ).checkpoint(eager=True)
    ok = F.col("reason").isNull()
    outcomes = judged.select(
        "submission_id", _status(F.col("reason")).alias("status"), "reason",
        F.when(ok, F.col("dose_label")).alias("dose_label"),
        F.when(ok & stock.isNotNull(), (stock - F.col("_vrank") - 1).cast("int")).alias("stock_left"),
    )
    accepted = judged.filter(ok)
    new_doses = append_with_ids(
        r.doses,
        accepted.select(
            "submission_id", "patient_id", "vaccine_id", "worker_id", "applied_date",
            F.col("dose_label").alias("dose_applied"), "lot_number", "clinic_location",
        ),
        "record_id", [F.col("submission_id")],
    ).select(*r.doses.columns)
    used = accepted.groupBy("vaccine_id").agg(F.count(F.lit(1)).alias("_used"))
    vaccines_out = r.vaccines.join(used, r.vaccines["id_vaccine"] == used["vaccine_id"], "left").select(
        *[(F.col("inventory") - F.coalesce(F.col("_used"), F.lit(0))).cast("int").alias("inventory")
          if c == "inventory" else r.vaccines[c] for c in r.vaccines.columns]
    )
    rejected = judged.filter(~ok).join(subs.select("submission_id", "body"), "submission_id").select(
        "submission_id", "reason", "body")
    return {"outcomes": outcomes, "doses": new_doses, "vaccines": vaccines_out, "rejected": rejected}
