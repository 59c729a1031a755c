"""Late rows, odd bodies, and rows without keys."""

import os
import tempfile

from pyspark.sql import functions as F
from vaxspark.functions.plan import with_sequence
from vaxspark.operators import changes


def test_row_numbers_are_longs(spark):
    assert dict(with_sequence(spark.range(5), [F.col("id")]).dtypes)["seq"] == "bigint"


def test_bulk_insert_with_ties_and_missing_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], "k long, v string")
    target = spark.createDataFrame([(2, "z")], "k long, v string")
    new, actions = changes.insert_missing(target, rows, "k", [F.col("k")])
    kept = sorted((r.k, r.v) for r in new.collect())
    assert [k for k, _ in kept] == [1, 3, 4] and {v for _, v in kept[1:]} == {"d", "e"}
    counts = {r.action: r["count"] for r in actions.groupBy("action").count().collect()}
    assert counts == {"inserted": 3, "duplicate": 2, "existing": 1}
