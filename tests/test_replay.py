import datetime as dt
import json
import os
import random

import pandas as pd

from tests import replay_model
from tests.builders import registry
from tests.conftest import data_root
from vaxspark import jobs
from vaxspark.plans import replay
from vaxspark.sources import schemas


def frames(path):
    return {n: pd.read_parquet(os.path.join(path, f"{n}.parquet")) for n in schemas.ALL}


def compare(rows, want):
    got = {(x.source, x.item_id): (x.status, x.reason, x.created_id) for x in rows}
    assert len(got) == len(rows) and set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, (len(bad), bad[:5])


def test_replay_of_odd_tables_equals_one_at_a_time(spark):
    path = os.path.join(data_root(), "odd")
    compare(jobs.registry_replay(spark, path).collect(), replay_model.replay(frames(path)))


def test_items_see_what_earlier_ones_changed(spark):
    # Random inputs made up for the test, with so few ids that most items name
    # children, workers, vaccines and tags which others create on the way.
    rng = random.Random(4)
    start = dt.datetime(2025, 1, 1)
    when = [start + dt.timedelta(minutes=rng.randrange(300)) for _ in range(900)]
    ids = range(1, 45)
    forms, requests, events = [], [], []
    for k in range(300):
        form = rng.choice(["patient", "patient", "dose_entry", "dose_entry", "beacon", "staff", "vaccine", "other"])
        body = {
            "patient": {"first_name": "A", "last_name": "B", "birth_date": f"2024-{rng.randint(1, 12)}-5", "gender": rng.choice(["Femenino", "x", "Masculino"]),
                        "nfc_token": rng.choice(["a", "b", "c", None, None]), "tutor": {"name": "T", "curp": rng.choice("KLM"), "number": rng.choice(["1", "9" * 25])}},
            "dose_entry": {"patient_id": rng.choice(ids), "vaccine_id": rng.randint(1, 6), "applied_date": f"2024-12-{rng.randint(1, 31)}", "worker_id": rng.choice([None, 1, 5, 9])},
            "beacon": {"uuid": rng.choice("uv"), "major": 1, "minor": rng.randint(1, 4), "patient_id": rng.choice(ids)},
            "staff": {"name": "N", "lastname": "L", "birth_date": "1990-1-1", "role": "Enfermero", "mail": f"m{rng.randint(1, 20)}"},
            "vaccine": {"name": "V", "inventory": rng.randint(0, 9)},
            "other": {},
        }[form]
        forms.append({"submission_id": k, "form": form, "received_at": when[k], "body": json.dumps(body)})
        requests.append({"request_id": k, "patient_id": rng.choice(ids), "vaccine_id": rng.randint(1, 6), "worker_id": rng.choice([None, 1, 5, 9]),
                         "request_date": dt.date(2025, rng.randint(1, 12), 1), "received_at": when[300 + k]})
        events.append({"event_id": k, "uuid": rng.choice("uv"), "major": 1, "minor": rng.randint(1, 5), "scanned_at": start, "received_at": when[600 + k]})
    steps = [{"id_scheme": k, "vaccine_id": 1 + k % 6, "dose_number": str(k), "ideal_age_months": k, "min_interval_days": rng.choice([0, 30, None])} for k in range(24)]
    tables = {
        "patients": [{"patient_id": 3, "birth_date": dt.date(2024, 5, 5), "nfc_token": "a"}], "guardians": [{"guardian_id": 1, "curp": "K"}],
        "vaccines": [{"id_vaccine": 1, "name": "V", "inventory": 40}, {"id_vaccine": 2, "name": "W", "min_age_months": 6, "max_age_months": 11}],
        "staff": [{"worker_id": 1, "mail": "m1"}], "schedule_steps": steps, "beacons": [{"id_beacon": 8, "uuid": "u", "major": 1, "minor": 1, "patient_id": 9}],
        "doses": [{"record_id": 70, "patient_id": 5, "vaccine_id": 1, "applied_date": dt.date(2025, 6, 1)}],
        "form_submissions": [*forms, *forms[:9]], "dose_requests": requests, "scan_events": [*events, events[0]],
    }
    r = registry(spark, **tables)
    want = replay_model.replay({n: pd.DataFrame(tables.get(n, []), columns=schemas.ALL[n].fieldNames(), dtype=object) for n in schemas.ALL})
    outcomes, append, changed = replay.replay(r)
    compare(outcomes.collect(), want)
    assert len({reason for _, reason, _ in want.values()}) >= 10
    created = {c for (s, _), (_, _, c) in want.items() if s == "dose_requests" and c}
    assert created <= {x.record_id for x in append["doses"].collect()}
    given = append["doses"].where("vaccine_id = 1").count()
    assert changed["vaccines"].where("id_vaccine = 1").first().inventory == 40 - given
    assert append["scan_log"].count() == sum(1 for (s, _), (status, *_) in want.items() if s == "scan_events" and status == "accepted")
    # Requests are judged once; the new doses are made from the stored outcomes.
    assert "request_id" not in append["doses"]._jdf.queryExecution().executedPlan().toString()
