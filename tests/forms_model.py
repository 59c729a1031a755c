"""Plain-Python, one-submission-at-a-time models of the form jobs, written
from the rules, used to check the distributed implementations."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

BLOOD = {"A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"}


def _obj(body):
    try:
        value = json.loads(body)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return str(value)


def _date(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", text):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _strip(text):
    return None if text is None else text.strip()


def _blank_none(text):
    t = _strip(text)
    return t if t else None


def _whole(value, signed_text):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        t = value.strip() if signed_text else value
        if re.fullmatch(r"[+-]?[0-9]+" if signed_text else r"[0-9]+", t):
            return int(t)
    return None


def _forms(subs: pd.DataFrame, form: str):
    rows = subs[subs.form == form].drop_duplicates(subset=["submission_id"]).sort_values("submission_id")
    return [(int(r.submission_id), _obj(r.body)) for r in rows.itertuples()]


def vaccines(subs):
    out = {}
    for sid, o in _forms(subs, "vaccine"):
        if o is None:
            out[sid] = ("rejected", "invalid_json") + (None,) * 6
            continue
        name = _text(o.get("name"))
        if name is None or name == "":
            out[sid] = ("rejected", "missing_field") + (None,) * 6
            continue

        def num(key):
            n = _whole(o.get(key), True)
            return n if n is not None and -2**31 <= n < 2**31 else None
        inv = num("inventory")
        out[sid] = ("accepted", None, name.strip(), 0 if inv is None else inv,
                    _blank_none(_text(o.get("manufacturer"))), _blank_none(_text(o.get("description"))),
                    num("min_age_months"), num("max_age_months"))
    return out


def staff(subs, existing_mails: set):
    out = {}
    taken = set(existing_mails)
    for sid, o in _forms(subs, "staff"):
        if o is None:
            out[sid] = ("rejected", "invalid_json")
            continue
        f = {k: (_strip(_text(o.get(k))) or "") for k in ("name", "lastname", "birth_date", "role", "mail")}
        if any(f[k] == "" for k in f):
            out[sid] = ("rejected", "missing_field")
        elif f["mail"] in taken:
            out[sid] = ("rejected", "duplicate_mail")
        elif _date(f["birth_date"]) is None:
            out[sid] = ("rejected", "invalid_date")
        elif f["role"] not in ("Administrador", "Almacen", "Enfermero"):
            out[sid] = ("rejected", "invalid_role")
        else:
            out[sid] = ("accepted", None)
            taken.add(f["mail"])
    return out


def beacons(subs, patient_ids: set):
    out = {}
    for sid, o in _forms(subs, "beacon"):
        nones = (None,) * 6
        if o is None:
            out[sid] = ("rejected", "invalid_json") + nones
            continue
        if any(o.get(k) is None for k in ("uuid", "major", "minor", "patient_id")):
            out[sid] = ("rejected", "missing_field") + nones
            continue
        nums = {k: _whole(o.get(k), False) for k in ("major", "minor", "patient_id")}
        if any(v is None for v in nums.values()) or not all(-2**31 <= nums[k] < 2**31 for k in ("major", "minor")):
            out[sid] = ("rejected", "invalid_value") + nones
            continue
        if nums["patient_id"] not in patient_ids:
            out[sid] = ("rejected", "unknown_patient") + nones
            continue
        estado = _text(o.get("estado"))
        estado = "Online" if estado is None else estado
        if estado not in ("Online", "Offline"):
            out[sid] = ("rejected", "constraint") + nones
            continue
        out[sid] = ("accepted", None, _text(o.get("uuid")), nums["major"], nums["minor"],
                    _text(o.get("lugar")), estado, nums["patient_id"])
    return out


def patients(subs, tokens: set, curps: set):
    out = {}
    tokens = set(tokens)
    curps = set(curps)
    for sid, o in _forms(subs, "patient"):
        if o is None:
            out[sid] = ("rejected", "invalid_json", None)
            continue
        vals = {k: _text(o.get(k)) for k in ("first_name", "last_name", "birth_date", "gender")}
        if any(v is None or v == "" for v in vals.values()):
            out[sid] = ("rejected", "missing_field", None)
            continue
        if _date(vals["birth_date"]) is None:
            out[sid] = ("rejected", "invalid_date", None)
            continue
        blood = _blank_none(_text(o.get("blood_type"))) or "O+"
        token = _blank_none(_text(o.get("nfc_token")))
        tutor = o.get("tutor") if isinstance(o.get("tutor"), dict) else {}
        t_name = _blank_none(_text(tutor.get("name")))
        t_last = _blank_none(_text(tutor.get("lastname")))
        t_curp = _blank_none(_text(tutor.get("curp")))
        linked = bool(t_name or t_last)
        creates = linked and (t_curp is None or t_curp not in curps)
        phone = _blank_none(_text(tutor.get("number")))
        digits = "".join(ch for ch in (phone or "") if ch in "0123456789")
        overflow = bool(digits) and int(digits) > 2**63 - 1
        if vals["gender"] not in ("Masculino", "Femenino") or blood not in BLOOD \
                or (token is not None and token in tokens) or (creates and overflow):
            out[sid] = ("rejected", "constraint", None)
            continue
        if token is not None:
            tokens.add(token)
        action = None
        if linked:
            action = "created" if creates else "reused"
            if creates and t_curp is not None:
                curps.add(t_curp)
        out[sid] = ("accepted", None, action)
    return out


def back_entries(subs, tables):
    patients_ = set(int(x) for x in tables["patients"].patient_id)
    vacc = {int(r.id_vaccine): (None if pd.isna(r.inventory) else int(r.inventory)) for r in tables["vaccines"].itertuples()}
    staff_ = set(int(x) for x in tables["staff"].worker_id)
    steps = {}
    st = tables["schedule_steps"].dropna(subset=["vaccine_id"]).sort_values(["ideal_age_months", "id_scheme"])
    for r in st.itertuples():
        steps.setdefault(int(r.vaccine_id), []).append(r.dose_number)
    counts = {}
    for r in tables["doses"].dropna(subset=["patient_id", "vaccine_id"]).itertuples():
        key = (int(r.patient_id), int(r.vaccine_id))
        counts[key] = counts.get(key, 0) + 1
    out = {}
    for sid, o in _forms(subs, "dose_entry"):
        if o is None:
            out[sid] = ("rejected", "invalid_json", None, None)
            continue
        f = {k: _strip(_text(o.get(k))) for k in ("patient_id", "vaccine_id", "worker_id", "applied_date")}
        if any(not f[k] for k in ("patient_id", "vaccine_id", "applied_date")):
            out[sid] = ("rejected", "missing_field", None, None)
            continue
        if _date(f["applied_date"]) is None:
            out[sid] = ("rejected", "invalid_date", None, None)
            continue
        pid = int(f["patient_id"]) if re.fullmatch(r"[0-9]+", f["patient_id"]) else None
        vid = int(f["vaccine_id"]) if re.fullmatch(r"[0-9]+", f["vaccine_id"]) else None
        if pid not in patients_:
            out[sid] = ("rejected", "unknown_patient", None, None)
            continue
        if vid not in vacc:
            out[sid] = ("rejected", "unknown_vaccine", None, None)
            continue
        stock = vacc[vid]
        if stock is not None and stock <= 0:
            out[sid] = ("rejected", "out_of_stock", None, None)
            continue
        cnt = counts.get((pid, vid), 0)
        plan = steps.get(vid, [])
        if cnt >= len(plan):
            out[sid] = ("rejected", "schedule_complete", None, None)
            continue
        w = f["worker_id"]
        if w:
            wid = int(w) if re.fullmatch(r"[0-9]+", w) else None
            if wid not in staff_:
                out[sid] = ("rejected", "unknown_worker", None, None)
                continue
        left = None
        if stock is not None:
            vacc[vid] = stock - 1
            left = stock - 1
        counts[(pid, vid)] = cnt + 1
        out[sid] = ("accepted", None, plan[cnt], left)
    return out
