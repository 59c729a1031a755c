"""A plain-Python registry that handles forms, dose requests and sightings one
at a time, used to check the distributed replay."""

from __future__ import annotations

import re

import pandas as pd

from tests.dose_model import _months
from tests.forms_model import BLOOD, _blank_none, _date, _obj, _strip, _text, _whole

KEYS = {"dose_requests": "request_id", "form_submissions": "submission_id", "scan_events": "event_id"}


def _int(value):
    return None if pd.isna(value) else int(value)


class Model:
    def __init__(self, t: dict[str, pd.DataFrame]):
        self.births = {int(r.patient_id): r.birth_date for r in t["patients"].itertuples()}
        self.tokens = {x for x in t["patients"].nfc_token if not pd.isna(x)}
        self.curps = {x for x in t["guardians"].curp if not pd.isna(x)}
        self.mails = {x for x in t["staff"].mail if not pd.isna(x)}
        self.workers = {int(x) for x in t["staff"].worker_id}
        self.vaccines = {int(r.id_vaccine): [_int(r.inventory), _int(r.min_age_months), _int(r.max_age_months)] for r in t["vaccines"].itertuples()}
        self.steps: dict[int, list] = {}
        for r in t["schedule_steps"].dropna(subset=["vaccine_id"]).sort_values(["ideal_age_months", "id_scheme"]).itertuples():
            self.steps.setdefault(int(r.vaccine_id), []).append(_int(r.min_interval_days) or 0)
        self.pairs: dict[tuple, list] = {}
        for r in t["doses"].dropna(subset=["patient_id", "vaccine_id"]).itertuples():
            self._dose(int(r.patient_id), int(r.vaccine_id), r.applied_date)
        self.tags = {}
        for r in t["beacons"].dropna(subset=["uuid", "major", "minor"]).sort_values("id_beacon").itertuples():
            self.tags.setdefault((r.uuid, int(r.major), int(r.minor)), _int(r.patient_id))
        last = {n: t[n].iloc[:, 0].max() for n in ("patients", "staff", "vaccines", "doses", "beacons", "scan_log")}
        self.last = {n: _int(x) or 0 for n, x in last.items()}

    def _dose(self, patient, vaccine, day):
        state = self.pairs.setdefault((patient, vaccine), [0, None])
        state[0] += 1
        state[1] = day if state[1] is None or day > state[1] else state[1]

    def _new(self, table):
        self.last[table] += 1
        return self.last[table]

    def handle(self, source, row):
        """(reason, created id) of one item."""
        if source == "scan_events":
            address = (row.uuid, _int(row.major), _int(row.minor))
            if None in address or address not in self.tags:
                return "unknown_beacon", None
            return (None, self._new("scan_log")) if self.tags[address] in self.births else ("unknown_patient", None)
        if source == "dose_requests":
            patient, vaccine, worker = (_int(x) for x in (row.patient_id, row.vaccine_id, row.worker_id))
            if not patient or not vaccine:
                return "missing_field", None
            return self._give(patient, vaccine, worker is None or worker in self.workers, row.request_date, True)
        body = _obj(row.body)
        if body is None:
            return "invalid_json", None
        handler = getattr(self, f"_{row.form}", None)
        return handler(body) if handler else ("unknown_form", None)

    def _give(self, patient, vaccine, worker_ok, day, timed):
        if patient not in self.births:
            return "unknown_patient", None
        if vaccine not in self.vaccines:
            return "unknown_vaccine", None
        stock, low, high = self.vaccines[vaccine]
        count, latest = self.pairs.get((patient, vaccine), (0, None))
        steps, age = self.steps.get(vaccine, []), _months(day, self.births[patient])
        if stock is not None and stock <= 0:
            return "out_of_stock", None
        if count >= len(steps):
            return "schedule_complete", None
        if timed and low is not None and age < low:
            return "too_young", None
        if timed and high is not None and age > high:
            return "too_old", None
        if timed and count and steps[count] and (day - latest).days < steps[count]:
            return "too_soon", None
        if not worker_ok:
            return "unknown_worker", None
        if stock is not None:
            self.vaccines[vaccine][0] -= 1
        self._dose(patient, vaccine, day)
        return None, self._new("doses")

    def _dose_entry(self, o):
        f = {k: _strip(_text(o.get(k))) for k in ("patient_id", "vaccine_id", "worker_id", "applied_date")}
        if not all(f[k] for k in ("patient_id", "vaccine_id", "applied_date")):
            return "missing_field", None
        if _date(f["applied_date"]) is None:
            return "invalid_date", None
        ids = {k: int(f[k]) if f[k] and re.fullmatch("[0-9]+", f[k]) else None for k in f if k != "applied_date"}
        return self._give(ids["patient_id"], ids["vaccine_id"], not f["worker_id"] or ids["worker_id"] in self.workers, _date(f["applied_date"]), False)

    def _beacon(self, o):
        if any(o.get(k) is None for k in ("uuid", "major", "minor", "patient_id")):
            return "missing_field", None
        major, minor, patient = (_whole(o[k], False) for k in ("major", "minor", "patient_id"))
        if None in (major, minor, patient) or not all(-2**31 <= x < 2**31 for x in (major, minor)):
            return "invalid_value", None
        if patient not in self.births:
            return "unknown_patient", None
        if _text(o.get("estado")) not in (None, "Online", "Offline"):
            return "constraint", None
        self.tags.setdefault((_text(o["uuid"]), major, minor), patient)
        return None, self._new("beacons")

    def _staff(self, o):
        f = {k: _strip(_text(o.get(k))) or "" for k in ("name", "lastname", "birth_date", "role", "mail")}
        if "" in f.values():
            return "missing_field", None
        if f["mail"] in self.mails:
            return "duplicate_mail", None
        if _date(f["birth_date"]) is None:
            return "invalid_date", None
        if f["role"] not in ("Administrador", "Almacen", "Enfermero"):
            return "invalid_role", None
        self.mails.add(f["mail"])
        self.workers.add(self._new("staff"))
        return None, self.last["staff"]

    def _vaccine(self, o):
        if not _text(o.get("name")):
            return "missing_field", None
        numbers = [_whole(o.get(k), True) for k in ("inventory", "min_age_months", "max_age_months")]
        stock, low, high = (n if n is not None and -2**31 <= n < 2**31 else None for n in numbers)
        self.vaccines[self._new("vaccines")] = [stock or 0, low, high]
        return None, self.last["vaccines"]

    def _patient(self, o):
        f = {k: _text(o.get(k)) for k in ("first_name", "last_name", "birth_date", "gender")}
        if not all(f.values()):
            return "missing_field", None
        if _date(f["birth_date"]) is None:
            return "invalid_date", None
        token = _blank_none(_text(o.get("nfc_token")))
        tutor = o["tutor"] if isinstance(o.get("tutor"), dict) else {}
        linked = _blank_none(_text(tutor.get("name"))) or _blank_none(_text(tutor.get("lastname")))
        curp = _blank_none(_text(tutor.get("curp")))
        creates = linked and (curp is None or curp not in self.curps)
        digits = re.sub("[^0-9]", "", _text(tutor.get("number")) or "")
        blood = _blank_none(_text(o.get("blood_type"))) or "O+"
        if f["gender"] not in ("Masculino", "Femenino") or blood not in BLOOD or token in self.tokens or (creates and int(digits or 0) >= 2**63):
            return "constraint", None
        if token:
            self.tokens.add(token)
        if creates and curp:
            self.curps.add(curp)
        self.births[self._new("patients")] = _date(f["birth_date"])
        return None, self.last["patients"]


def replay(t: dict[str, pd.DataFrame]) -> dict:
    """(source, id) -> (status, reason, created id)."""
    items = [(r.received_at, name, int(getattr(r, key)), r) for name, key in KEYS.items() for r in t[name].drop_duplicates(subset=[key]).itertuples()]
    model, out = Model(t), {}
    for _, source, item, row in sorted(items, key=lambda x: x[:3]):
        reason, created = model.handle(source, row)
        out[source, item] = ("rejected" if reason else "accepted", reason, created)
    return out
