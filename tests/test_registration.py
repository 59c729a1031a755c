import json
import os

import pandas as pd
import pytest

from tests import forms_model
from tests.builders import registry
from tests.conftest import data_root
from tests.dose_model import read_tables
from vaxspark.operators import registration
from vaxspark.sources.registry import load

FOLDERS = ["odd", "sf0.01"]


def _subs(path):
    return pd.read_parquet(os.path.join(path, "form_submissions.parquet"))


def _compare(got_df, want, cols):
    got = {row.submission_id: tuple(row[c] for c in cols) for row in got_df.collect()}
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", FOLDERS)
def test_vaccine_registration(spark, folder):
    path = os.path.join(data_root(), folder)
    r = load(spark, path)
    outcomes, rows = registration.register_vaccines(r, r.form_submissions)
    cols = ["status", "reason", "name", "inventory", "manufacturer", "description", "min_age_months", "max_age_months"]
    want = forms_model.vaccines(_subs(path))
    _compare(outcomes, want, cols)
    accepted = sum(1 for v in want.values() if v[0] == "accepted")
    ids = [row.id_vaccine for row in rows.collect()]
    base = r.vaccines.agg({"id_vaccine": "max"}).first()[0]
    assert sorted(ids) == list(range(base + 1, base + 1 + accepted))


@pytest.mark.parametrize("folder", FOLDERS)
def test_staff_registration(spark, folder):
    path = os.path.join(data_root(), folder)
    r = load(spark, path)
    outcomes, rows = registration.register_staff(r, r.form_submissions)
    mails = set(m for m in pd.read_parquet(os.path.join(path, "staff.parquet")).mail if m is not None)
    want = forms_model.staff(_subs(path), mails)
    _compare(outcomes, want, ["status", "reason"])
    assert rows.count() == sum(1 for v in want.values() if v[0] == "accepted")


@pytest.mark.parametrize("folder", FOLDERS)
def test_beacon_registration(spark, folder):
    path = os.path.join(data_root(), folder)
    r = load(spark, path)
    outcomes, _ = registration.register_beacons(r, r.form_submissions)
    ids = set(int(x) for x in pd.read_parquet(os.path.join(path, "patients.parquet")).patient_id)
    want = forms_model.beacons(_subs(path), ids)
    _compare(outcomes, want, ["status", "reason", "uuid", "major", "minor", "lugar", "estado", "patient_id"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_patient_registration(spark, folder):
    path = os.path.join(data_root(), folder)
    r = load(spark, path)
    out = registration.register_patients(r, r.form_submissions)
    p = pd.read_parquet(os.path.join(path, "patients.parquet"))
    g = pd.read_parquet(os.path.join(path, "guardians.parquet"))
    want = forms_model.patients(_subs(path), set(t for t in p.nfc_token if t is not None),
                                set(c for c in g.curp if c is not None))
    _compare(out["outcomes"], want, ["status", "reason", "guardian_action"])
    accepted = [v for v in want.values() if v[0] == "accepted"]
    assert out["patients"].count() == len(accepted)
    assert out["guardians"].count() == sum(1 for v in accepted if v[2] == "created")
    links = out["guardianships"].collect()
    assert len(links) == sum(1 for v in accepted if v[2] is not None)
    assert all(row.guardian_id is not None for row in links)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dose_back_entry(spark, folder):
    path = os.path.join(data_root(), folder)
    r = load(spark, path)
    out = registration.record_doses(r, r.form_submissions)
    want = forms_model.back_entries(_subs(path), read_tables(path))
    _compare(out["outcomes"], want, ["status", "reason", "dose_label", "stock_left"])
    assert out["doses"].count() == sum(1 for v in want.values() if v[0] == "accepted")


def test_beacon_numbers(spark):
    # Forms made up for the test.
    patient_ids = {1: '1', 2: '"1"', 3: '" 1 "', 4: '"' + "9" * 25 + '"', 5: "9" * 25, 6: '"x"', 7: "1.5"}
    forms = [
        {"submission_id": k, "form": "beacon", "body": f'{{"uuid": "u", "major": 1, "minor": 2, "patient_id": {v}}}'}
        for k, v in patient_ids.items()
    ]
    r = registry(spark, patients=[{"patient_id": 1}], form_submissions=forms)
    outcomes, _ = registration.register_beacons(r, r.form_submissions)
    assert {x.submission_id: x.reason for x in outcomes.collect()} == {
        1: None, 2: None, 3: "invalid_value", 4: "unknown_patient", 5: "unknown_patient", 6: "invalid_value", 7: "invalid_value",
    }


def test_phone_counts_only_for_created_guardians(spark):
    # Forms made up for the test: overflowing phones combined with shared
    # tokens and shared national ids.
    def form(sid, token=None, **tutor):
        body = {"first_name": "A", "last_name": "B", "birth_date": "2024-1-2", "gender": "Femenino", "nfc_token": token, "tutor": tutor or None}
        return {"submission_id": sid, "form": "patient", "body": json.dumps(body)}

    long = "9" * 25
    forms = [
        form(1, number=long), form(2, name="x", curp="K", number=long), form(3, name="x", number=long),
        form(4, "t1", name="x", curp="N", number=long), form(5, "t1", name="x", curp="N", number="55"),
        form(6, "t1", name="x", curp="M"), form(7, name="x", curp="N", number=long), form(8, "t2", name="x", curp="M", number=long),
        form(9, "t2", name="x", curp="M"), form(10, name="x", curp="M", number=long), form(11, "t2", lastname="x"),
    ]
    r = registry(spark, patients=[{"patient_id": 1}], guardians=[{"guardian_id": 1, "curp": "K"}], guardianships=[], form_submissions=forms)
    out = registration.register_patients(r, r.form_submissions)
    want = forms_model.patients(pd.DataFrame(forms), set(), {"K"})
    _compare(out["outcomes"], want, ["status", "reason", "guardian_action"])
    assert [k for k, v in want.items() if v[0] == "rejected"] == [3, 4, 6, 8, 11]
    assert {x.patient_id for x in out["guardianships"].collect()} <= {x.patient_id for x in out["patients"].collect()}
