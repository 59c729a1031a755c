"""A plain-Python, one-request-at-a-time model of the dose rules, used to
check the distributed implementation."""

from __future__ import annotations

import pandas as pd


def _months(on, birth) -> int:
    m = (on.year - birth.year) * 12 + (on.month - birth.month)
    return m - 1 if on.day < birth.day else m


def judge_all(tables: dict[str, pd.DataFrame], sequential: bool, order=("request_date", "request_id")) -> dict:
    patients = {int(p): b for p, b in zip(tables["patients"].patient_id, tables["patients"].birth_date)}
    vaccines = {
        int(r.id_vaccine): [None if pd.isna(r.inventory) else int(r.inventory),
                            None if pd.isna(r.min_age_months) else int(r.min_age_months),
                            None if pd.isna(r.max_age_months) else int(r.max_age_months)]
        for r in tables["vaccines"].itertuples()
    }
    staff = set(int(w) for w in tables["staff"].worker_id)
    steps: dict[int, list] = {}
    st = tables["schedule_steps"].dropna(subset=["vaccine_id"]).sort_values(["ideal_age_months", "id_scheme"])
    for r in st.itertuples():
        steps.setdefault(int(r.vaccine_id), []).append(
            (r.dose_number, None if pd.isna(r.min_interval_days) else int(r.min_interval_days)))
    pairs: dict[tuple, list] = {}
    d = tables["doses"].dropna(subset=["patient_id", "vaccine_id"])
    for r in d.itertuples():
        key = (int(r.patient_id), int(r.vaccine_id))
        cur = pairs.setdefault(key, [0, None])
        cur[0] += 1
        cur[1] = r.applied_date if cur[1] is None or r.applied_date > cur[1] else cur[1]
    reqs = tables["dose_requests"].drop_duplicates(subset=["request_id"]).sort_values(list(order))
    out = {}
    for r in reqs.itertuples():
        pid = None if pd.isna(r.patient_id) else int(r.patient_id)
        vid = None if pd.isna(r.vaccine_id) else int(r.vaccine_id)
        wid = None if pd.isna(r.worker_id) else int(r.worker_id)
        day = r.request_date
        reason = None
        label = None
        if not pid or not vid:
            reason = "missing_field"
        elif pid not in patients:
            reason = "unknown_patient"
        elif vid not in vaccines:
            reason = "unknown_vaccine"
        else:
            stock, lo, hi = vaccines[vid]
            cnt, last = pairs.get((pid, vid), [0, None])
            plan = steps.get(vid, [])
            age = _months(day, patients[pid])
            if stock is not None and stock <= 0:
                reason = "out_of_stock"
            elif cnt >= len(plan):
                reason = "schedule_complete"
            elif lo is not None and age < lo:
                reason = "too_young"
            elif hi is not None and age > hi:
                reason = "too_old"
            elif cnt > 0 and plan[cnt][1] and (day - last).days < plan[cnt][1]:
                reason = "too_soon"
            elif wid is not None and wid not in staff:
                reason = "unknown_worker"
            else:
                label = plan[cnt][0]
        stock_left = None
        if reason is None and sequential:
            stock = vaccines[vid][0]
            if stock is not None:
                vaccines[vid][0] = stock - 1
                stock_left = stock - 1
            cnt, last = pairs.get((pid, vid), [0, None])
            pairs[(pid, vid)] = [cnt + 1, day if last is None or day > last else last]
        out[int(r.request_id)] = (reason, label, stock_left)
    return out


def read_tables(data_dir: str) -> dict[str, pd.DataFrame]:
    import os
    names = ["patients", "vaccines", "staff", "schedule_steps", "doses", "dose_requests"]
    return {n: pd.read_parquet(os.path.join(data_dir, f"{n}.parquet")) for n in names}
