from pyspark.sql import Window
from pyspark.sql import functions as F

from vaxspark.functions.columns import like_to_regex, strip_ws, utc_day
from vaxspark.functions.plan import group_rank, with_sequence


def test_sequence_equals_window_numbering(spark):
    df = spark.range(0, 20000).select(
        (F.col("id") % 97).alias("k"), F.col("id"), (F.col("id") * 7919 % 1000).alias("v"))
    order = [F.col("v").desc(), F.col("id")]
    got = with_sequence(df, order, "seq")
    want = df.withColumn("want", F.row_number().over(Window.orderBy(*order)))
    bad = got.join(want, ["id"]).filter(F.col("seq") != F.col("want")).count()
    assert bad == 0 and got.count() == 20000


def test_group_rank_with_a_hot_group(spark):
    # a third of the rows share one key
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id") % 50).alias("k"), F.col("id"))
    got = group_rank(df, ["k"], [F.col("id").desc()], "r")
    want = df.withColumn("w", F.row_number().over(Window.partitionBy("k").orderBy(F.col("id").desc())) - 1)
    assert got.join(want, ["k", "id"]).filter(F.col("r") != F.col("w")).count() == 0


def test_like_translation_and_strip(spark):
    rows = spark.createDataFrame(
        [("a%b",), ("axxb",), ("a_b",), ("acb",), ("back\\slash",), ("  pad 　",)], "t string")
    def hits(pattern):
        return sorted(r.t for r in rows.filter(F.col("t").rlike(like_to_regex(pattern))).collect())
    assert hits("a\\%b") == ["a%b"]
    assert hits("a%b") == ["a%b", "a_b", "acb", "axxb"]
    assert hits("a\\_b") == ["a_b"]
    assert hits("k\\\\s") == ["back\\slash"]
    assert rows.select(strip_ws(F.col("t")).alias("s")).filter("s = 'pad'").count() == 1


def test_utc_day_ignores_session_zone(spark):
    import datetime as dt
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
        df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert df.select(utc_day(F.col("ts"))).first()[0] == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
