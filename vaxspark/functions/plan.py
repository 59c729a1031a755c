"""DataFrame helpers about physical planning: size-checked broadcast and
distributed sequence numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxspark.session import work_root

# Catalogue tables (vaccines, schedule steps) hold a few dozen rows; anything
# up to this many rows is shipped to every task instead of shuffling the facts.
BROADCAST_ROW_LIMIT = 200_000
# Sets of single keys take a few dozen bytes a row, so more of them may be shipped.
BROADCAST_KEY_LIMIT = 2_000_000
# Rows that one task sorts or groups in memory.
PART_ROWS = 500_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap on a large
    table: it stops as soon as the bound is exceeded.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def table_fits(r, name: str, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """``fits_broadcast`` for one table of a registry, checked once per
    registry object and bound."""
    cache = r.__dict__.setdefault("_fits", {})
    key = (name, max_rows)
    if key not in cache:
        cache[key] = fits_broadcast(r.table(name), max_rows)
    return cache[key]


def bounded_broadcast(df: DataFrame, checked: bool) -> DataFrame:
    """Hint a broadcast only for a side whose size was checked.

    ``checked`` is the result of ``fits_broadcast`` on the table the side is
    derived from. Beyond the bound the side is left to the planner, which
    then picks a shuffled join.
    """
    return F.broadcast(df) if checked else df


def in_parts(r, name: str, rows: DataFrame, *keys: str) -> DataFrame:
    """Deal ``rows``, taken from one table of a registry, by ``keys`` over parts
    of about ``PART_ROWS`` rows.

    Grouping or sorting right after a scan holds a whole file split in memory,
    and well compressed shuffles are merged into parts of many million rows.
    Here the number of parts follows that of the rows, and later steps by the
    same keys need no other shuffle. The table is counted once per registry object.
    """
    sizes = r.__dict__.setdefault("_rows", {})
    if name not in sizes:
        sizes[name] = r.table(name).count()
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-sizes[name] // PART_ROWS))
    return rows.repartition(parts, *keys)


def with_sequence(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Add the 1-based position of every row in a total order, without a
    single-partition window.

    The rows are range-partitioned on the order and sorted inside each
    partition; a row's position is the number of rows in earlier partitions
    plus its place inside its own. Only the per-partition counts (one row per
    partition) are collected into a window, and they are broadcast back.
    ``order`` must end in a unique key so the numbering is deterministic.

    The sorted partitions are checkpointed to the shared checkpoint folder
    first, so the counts and the rows read the very same partitions (adaptive
    execution may otherwise coalesce the two branches differently) and a lost
    executor recomputes nothing but a read.
    """
    spark = df.sparkSession
    work_root(spark)
    mask = (1 << 33) - 1
    # No explicit partition count: the shuffle partition setting applies and
    # adaptive execution may merge neighbouring ranges, which keeps the order.
    sorted_parts = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    ranged = (
        sorted_parts
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row_tag"), 33))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: a size bound set by the shuffle partition count.
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name,
        F.col("_offset") + F.col("_row_tag").bitwiseAND(F.lit(mask)) + 1,
    )
    return numbered.drop("_row_tag", "_part", "_offset")


def group_rank(df: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """0-based position of each row within its group by ``order`` (a total
    order within the group), without a window partitioned by the group.

    A window would hand a whole group to one task; here the rows are numbered
    by a range-partitioned sequence over (group, order), which splits a large
    group over many partitions, and each group's first number comes from a
    partial aggregation.
    """
    numbered = with_sequence(df, [F.col(c) for c in group] + list(order), "_gseq")
    firsts = numbered.groupBy(*group).agg(F.min("_gseq").alias("_gfirst"))
    return numbered.join(firsts, group).withColumn(name, F.col("_gseq") - F.col("_gfirst")).drop("_gseq", "_gfirst")
