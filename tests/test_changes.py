import datetime as dt
import json

from pyspark.sql import functions as F

from tests.builders import registry
from vaxspark.operators import changes
from vaxspark.sources import export

D = dt.date


def small(spark):
    return registry(
        spark,
        patients=[
            {"patient_id": 1, "first_name": "Ana", "last_name": "Uno", "birth_date": D(2020, 1, 31)},
            {"patient_id": 2, "first_name": "Beto", "last_name": "Dos", "birth_date": D(2020, 2, 29)},
        ],
        guardianships=[
            {"relation_id": 10, "patient_id": 1, "guardian_id": 5},
            {"relation_id": 11, "patient_id": 1, "guardian_id": 6},
            {"relation_id": 12, "patient_id": 2, "guardian_id": 5},
        ],
        guardians=[{"guardian_id": 5}, {"guardian_id": 6}],
        doses=[
            {"record_id": 100, "patient_id": 1, "vaccine_id": 7, "applied_date": D(2021, 1, 1)},
            {"record_id": 101, "patient_id": 2, "vaccine_id": 8, "applied_date": D(2021, 1, 2)},
            {"record_id": 102, "patient_id": None, "vaccine_id": 7, "applied_date": D(2021, 1, 3)},
        ],
        beacons=[{"id_beacon": 3, "patient_id": 1}],
        vaccines=[{"id_vaccine": 7, "name": "Uno"}, {"id_vaccine": 8, "name": "Uno"}],
        schedule_steps=[{"id_scheme": 1, "vaccine_id": 7, "dose_number": "D1", "ideal_age_months": 0}],
    )


def test_delete_patients_reports_and_cascades(spark):
    r = small(spark)
    ids = spark.createDataFrame([(1,), (1,), (99,), (None,)], "patient_id bigint")
    report, tables = changes.delete_patients(r, ids)
    got = {row.patient_id: tuple(row)[1:] for row in report.collect()}
    assert got == {1: (True, 2, 1, 1), 99: (False, 0, 0, 0)}
    assert [row.patient_id for row in tables["patients"].collect()] == [2]
    assert sorted(row.relation_id for row in tables["guardianships"].collect()) == [12]
    assert sorted(row.record_id for row in tables["doses"].collect()) == [101, 102]
    assert tables["beacons"].count() == 0


def test_delete_vaccines_keeps_same_name(spark):
    r = small(spark)
    ids = spark.createDataFrame([(7,), (42,)], "id_vaccine bigint")
    report, tables = changes.delete_vaccines(r, ids)
    got = {row.id_vaccine: tuple(row)[1:] for row in report.collect()}
    assert got == {7: (True, 2, 1), 42: (False, 0, 0)}
    assert [row.id_vaccine for row in tables["vaccines"].collect()] == [8]
    assert [row.record_id for row in tables["doses"].collect()] == [101]
    assert tables["schedule_steps"].count() == 0


def test_insert_missing_is_idempotent(spark):
    r = small(spark)
    batch = spark.createDataFrame(
        [(1, "x"), (3, "first"), (3, "second"), (4, "y")], "patient_id bigint, first_name string"
    ).select(
        "patient_id", "first_name", F.lit("L").alias("last_name"), F.lit(D(2020, 5, 5)).alias("birth_date"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in r.patients.schema.fields[4:]],
    ).withColumn("_order", F.monotonically_increasing_id())
    new_rows, actions = changes.insert_missing(r.patients, batch, "patient_id", [F.col("_order")])
    assert sorted((row.patient_id, row.first_name) for row in new_rows.collect()) == [(3, "first"), (4, "y")]
    assert sorted((a.key, a.action) for a in actions.collect()) == [
        (1, "existing"), (3, "duplicate"), (3, "inserted"), (4, "inserted")]
    target = r.patients.unionByName(new_rows)
    again, _ = changes.insert_missing(target, batch, "patient_id", [F.col("_order")])
    assert again.count() == 0


def test_append_with_ids_continues_after_max(spark):
    r = small(spark)
    rows = spark.createDataFrame([("b",), ("a",), ("c",)], "name string")
    out = changes.append_with_ids(r.vaccines.select("id_vaccine"), rows, "id_vaccine", [F.col("name")])
    assert sorted((row.name, row.id_vaccine) for row in out.collect()) == [("a", 9), ("b", 10), ("c", 11)]


def test_json_lines_round_trip(spark):
    r = small(spark)
    lines = export.export_json(r.doses).collect()
    parsed = sorted((json.loads(row.line) for row in lines), key=lambda d: d["record_id"])
    assert parsed[2] == {
        "record_id": 102, "patient_id": None, "vaccine_id": 7, "worker_id": None,
        "applied_date": "2021-01-03", "dose_applied": None, "lot_number": None, "clinic_location": None,
    }


def test_save_and_load_round_trip(spark, sf0001, tmp_path):
    from vaxspark.sources.registry import load, save

    r = load(spark, sf0001)
    out = str(tmp_path / "copy")
    save(r, out)
    again = load(spark, out)
    for name in ("patients", "doses", "vaccines"):
        a = sorted(map(tuple, getattr(r, name).collect()), key=repr)
        b = sorted(map(tuple, getattr(again, name).collect()), key=repr)
        assert a == b


def _anti_join(spark, keys, rows):
    """The plan of a deletion whose keys Spark itself takes for too many to ship."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return changes.without(keys)(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_deleting_children_does_not_shuffle_the_doses(spark):
    assert "SortMergeJoin" not in _anti_join(spark, spark.sql("SELECT 1L AS patient_id"), small(spark).doses)


def test_deleting_vaccines_does_not_gather_the_doses_by_vaccine(spark):
    assert "SortMergeJoin" not in _anti_join(spark, spark.sql("SELECT 1L AS vaccine_id"), small(spark).doses)
