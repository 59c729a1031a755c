"""Dose counts for publication, with small groups withheld."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxspark.functions.plan import bounded_broadcast, table_fits
from vaxspark.operators.reports import in_range
from vaxspark.session import work_root
from vaxspark.sources.registry import Registry

DIMENSIONS = ("zone_name", "vaccine_name", "year")


def dose_cube(r: Registry, date_from: date, date_to: date, min_group: int) -> DataFrame:
    """Doses by clinic, vaccine and year with all totals (NULL: all values), and
    whether fewer than ``min_group`` distinct children stand behind a number.

    A total over a group that is large enough is large enough itself. So children
    are counted apart only for the finest groups, and again for totals of small
    ones, which hold few children each; the facts are never multiplied by the
    number of totals.
    """
    names = bounded_broadcast(r.vaccines.select(F.col("id_vaccine").alias("vaccine_id"), F.col("name").alias("vaccine_name")), table_fits(r, "vaccines"))
    doses = in_range(r.doses, date_from, date_to).where("clinic_location <> ''").join(names, "vaccine_id")
    people = doses.groupBy(F.col("clinic_location").alias("zone_name"), "vaccine_name", F.year("applied_date").alias("year"), "patient_id").agg(F.count(F.lit(1)).alias("n"))
    finest = people.groupBy(*DIMENSIONS).agg(F.sum("n").alias("n"), F.count("patient_id").alias("children"))
    few = people.join(finest.where(F.col("children") < min_group), list(DIMENSIONS), "left_semi")

    cell = F.struct(*DIMENSIONS).alias("cell")
    totals = finest.cube(*DIMENSIONS).agg(F.sum("n").alias("doses"), F.max("children").alias("most")).where("doses is not null")
    together = few.cube(*DIMENSIONS).agg(F.count_distinct("patient_id").alias("together")).select(cell, "together")
    small = (F.col("most") < min_group) & (F.coalesce("together", F.lit(0)) < min_group)
    return totals.select(cell, "doses", "most").join(together, "cell", "left").select("cell", "doses", small.alias("small"))


def _sums(cell: Column) -> Column:
    """The three sums that a number is part of, one along each dimension: a total
    and the numbers that split it agree in the other two dimensions."""
    def along(dimension: str) -> Column:
        rest = [F.when(F.lit(d != dimension), cell[d]).alias(d) for d in DIMENSIONS]
        return F.struct(F.lit(dimension).alias("along"), *rest)

    return F.explode(F.array(*(along(d) for d in DIMENSIONS)))


def _withheld_beside_small(cube: DataFrame) -> DataFrame:
    """Cells that must be withheld so that no small one follows by subtraction.

    First each sum with a single withheld number gives up its smallest published
    one, until no such sum is left. Then those are released that turn out not to
    be needed. Many leave at once; where too many would leave one sum, they stay
    and a random half tries again. Both loops end, as cells are finite, and each
    round reads aggregates of the cube only.
    """
    small = cube.where("small").select("cell")
    added: list[DataFrame] = []
    while True:
        beside = reduce(DataFrame.unionByName, added, small).withColumn("withheld", F.lit(True))
        numbers = cube.join(beside, "cell", "left").select("cell", "doses", "withheld", _sums(F.col("cell")).alias("line"))
        lines = numbers.groupBy("line").agg(F.count("withheld").alias("n"), F.min(F.when(F.col("withheld").isNull(), F.struct("doses", "cell"))).alias("least"))
        more = lines.where("n = 1").select("least.cell").distinct().checkpoint()
        if more.isEmpty():
            break
        added.append(more)

    extra = reduce(DataFrame.unionByName, added, small.limit(0))
    turn = 0
    while True:
        held = small.unionByName(extra).select("cell", _sums(F.col("cell")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
        spare = extra.select("cell", _sums(F.col("cell")).alias("line")).join(held, "line")
        spare = spare.withColumn("least", F.min("n").over(Window.partitionBy("cell"))).where("least > 2").checkpoint()
        if spare.isEmpty():
            return extra
        leaving = spare if turn == 0 else spare.where(F.pmod(F.xxhash64("cell", F.lit(turn)), F.lit(2)) == 0)
        crowded = leaving.groupBy("line").agg((F.any_value("n") - F.count(F.lit(1))).alias("left")).where("left < 2")
        stays = leaving.join(crowded, "line", "left_semi").select("cell")
        released = leaving.select("cell").distinct().join(stays, "cell", "left_anti")
        extra = extra.join(released, "cell", "left_anti").checkpoint()
        turn += 1


def public_dose_cube(r: Registry, date_from: date, date_to: date, min_group: int = 10) -> DataFrame:
    """The dose cube as it may be published: small numbers are NULL, and so are as
    many others as it takes that none of them is a total less its other parts."""
    work_root(r.spark)
    cube = dose_cube(r, date_from, date_to, min_group).checkpoint()
    beside = _withheld_beside_small(cube).withColumn("beside", F.lit(True))
    shown = F.when(~F.col("small") & F.col("beside").isNull(), F.col("doses"))
    return cube.join(beside, "cell", "left").select("cell.*", "small", shown.alias("doses_applied"))
