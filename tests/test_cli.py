from vaxspark.__main__ import available_jobs, main
from vaxspark.session import sizing_conf


def test_list_names_every_job(capsys):
    main(["list"])
    out = capsys.readouterr().out
    jobs = available_jobs()
    assert len(jobs) >= 70
    for name in ("report_kpis", "dose_application_stream", "patient_registration"):
        assert name in jobs and name in out


def test_run_prints_a_job(spark, sf0001, capsys):
    main(["run", "low_stock", sf0001, "--rows", "4"])
    out = capsys.readouterr().out
    assert "rank" in out and "inventory" in out


def test_sizing_conf_bounds():
    small = sizing_conf(50 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = sizing_conf(100 << 40, 8000)
    assert big["spark.sql.shuffle.partitions"] == "100000"
