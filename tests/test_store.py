import datetime as dt
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tests.builders import registry
from vaxspark import jobs
from vaxspark.operators import changes, quality
from vaxspark.sources import export
from vaxspark.sources import schemas


def test_deletes_create_no_orphans(spark, sf0001):
    from vaxspark.operators import integrity
    from vaxspark.sources.registry import load

    r = load(spark, sf0001)
    ids = r.patients.filter(F.col("patient_id") % 7 == 0).select("patient_id")
    _, tables = changes.delete_patients(r, ids)
    after = r.replace(**tables)
    before_v = {tuple(x) for x in integrity.check_constraints(r).filter("rule = 'foreign'").collect()}
    after_v = {tuple(x) for x in integrity.check_constraints(after).filter("rule = 'foreign'").collect()}
    assert after_v <= before_v
    vids = r.vaccines.filter(F.col("id_vaccine") <= 3).select("id_vaccine")
    _, vtables = changes.delete_vaccines(r, vids)
    after2 = r.replace(**vtables)
    after2_v = {tuple(x) for x in integrity.check_constraints(after2).filter("rule = 'foreign'").collect()}
    assert after2_v <= before_v


def test_merge_moves_references_and_fills_gaps(spark, tmp_path):
    # Children made up for the test: 1, 4 and 6 are one child registered thrice.
    def child(key, **more):
        return {"patient_id": key, "first_name": "Ana ", "last_name": "Paz", "birth_date": dt.date(2020, 1, 1), **more}

    r = registry(
        spark, patients=[child(1), child(4, notes="four"), child(6, notes="six", gender="Femenino"), {**child(8), "last_name": "Other"}],
        doses=[{"record_id": k, "patient_id": p} for k, p in enumerate([1, 4, 4, 6, 8, None])], beacons=[{"id_beacon": 1, "patient_id": 6}],
        guardianships=[{"relation_id": 1, "patient_id": 4}], scan_log=[{"log_id": 1, "patient_id": 4}],
    )
    source = str(tmp_path / "source")
    for name in schemas.ALL:
        r.table(name).write.parquet(f"{source}/{name}.parquet")
    report = {tuple(x) for x in jobs.patient_merge(spark, source).collect()}
    assert report == {(4, 1, 1, 2, 0, 1), (6, 1, 0, 1, 1, 0)}
    merged = quality.duplicate_patient_candidates(r).selectExpr("explode(patient_ids) AS patient_id", "kept_patient_id").where("patient_id <> kept_patient_id")
    _, change = changes.merge_patients(r, merged)
    after = r.replace(**{name: turn(r.table(name)) for name, turn in change.items()})
    kept = {x.patient_id: x for x in after.patients.collect()}
    assert set(kept) == {1, 8} and kept[1].notes == "four" and kept[1].gender == "Femenino" and kept[1].first_name == "Ana "
    assert sorted(x.patient_id or 0 for x in after.doses.collect()) == [0, 1, 1, 1, 1, 8]
    assert quality.duplicate_patient_candidates(after).isEmpty()


def test_json_lines_are_written_compressed(spark, tmp_path):
    lines = spark.range(100).selectExpr("id", "to_json(struct(id)) as line")
    export.write_json_lines(lines, str(tmp_path / "lines"))
    assert all(f.name.endswith(".gz") for f in (tmp_path / "lines").glob("part-*"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "lines")).collect()) == sorted(r.line for r in lines.collect())
