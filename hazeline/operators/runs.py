"""Gaps and islands: find runs of consecutive dates per entity, and the gaps between them.

Dates are packed into one bitmask per entity and 60-step block before the shuffle. Each entity therefore
shuffles one value per block and input task regardless of its row count, and no calendar table needs to
be joined to the entities. With ``step_days=7`` a step is an ISO week, identified by its Monday.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lag,
    lit,
    sequence,
    unix_date,
)

from hazeline.settings import Period

_STEPS_PER_BLOCK = 60
_DAYS_FROM_MONDAY_TO_EPOCH = 3


def find_date_islands(
    df: DataFrame, entity_col: str, date_col: Column | str, step_days: int = 1
) -> DataFrame:
    """Return ``(entity, start_date, end_date)`` for each maximal run of consecutive dates in ``df``."""
    ordered_window = Window.partitionBy(entity_col).orderBy("first")
    cumulative_steps = F.sum(col("last") - col("first") + 1).over(ordered_window)
    return (
        _find_block_islands(df, entity_col, date_col, step_days)
        # All segments of an island have the same number of missing steps before them.
        .withColumn("absent", col("last") - cumulative_steps)
        .groupBy(entity_col, "absent")
        .agg(
            _step_to_date(F.min("first"), step_days).alias("start_date"),
            _step_to_date(F.max("last"), step_days).alias("end_date"),
        )
        .drop("absent")
    )


def find_date_gaps(
    entities: DataFrame, df: DataFrame, entity_col: str, date_col: str, period: Period
) -> DataFrame:
    """Return ``(entity, start_date, end_date)`` for each maximal run of dates in ``period`` missing from ``df``.

    Only entities in ``entities`` are reported. That DataFrame may contain duplicates.
    """
    step_days = period.step_days
    step_before = _date_to_step(lit(period.start), step_days) - 1
    step_after = _date_to_step(lit(period.end), step_days) + 1
    islands = _find_block_islands(
        df.where(col(date_col).between(period.start, period.end)),
        entity_col,
        date_col,
        step_days,
    )
    # A sentinel just after the period closes each requested entity's last gap and flags the entity as requested.
    sentinels = entities.select(
        entity_col, step_after.alias("first"), step_after.alias("last")
    ).distinct()

    entity_window = Window.partitionBy(entity_col)
    previous_end = coalesce(
        lag("last").over(entity_window.orderBy("first")), step_before
    )
    return (
        islands.unionByName(sentinels)
        .withColumns(
            {
                "previous": previous_end,
                "listed": F.max("last").over(entity_window) == step_after,
            }
        )
        .where(col("listed") & (col("first") > col("previous") + 1))
        .select(
            entity_col,
            _step_to_date(col("previous") + 1, step_days).alias("start_date"),
            _step_to_date(col("first") - 1, step_days).alias("end_date"),
        )
    )


def build_date_bitmasks(
    df: DataFrame, key: Sequence[str], date_col: Column | str, step_days: int = 1
) -> DataFrame:
    """Build a ``mask`` of the steps present per ``key`` and ``block``. Null dates go into a null block."""
    return (
        df.select(*key, _date_to_step(date_col, step_days).alias("step"))
        .groupBy(*key, expr(f"step - pmod(step, {_STEPS_PER_BLOCK})").alias("block"))
        .agg(
            expr(
                f"bit_or(shiftleft(1L, int(pmod(ifnull(step, 0), {_STEPS_PER_BLOCK}))))"
            ).alias("mask")
        )
    )


def explode_date_bitmasks(masks: DataFrame, output_col: str) -> DataFrame:
    """Explode daily masks from ``build_date_bitmasks`` into one row per set bit, with its date in ``output_col``."""
    set_bits = masks.withColumn(
        "bit", explode(sequence(lit(0), lit(_STEPS_PER_BLOCK - 1)))
    ).where("getbit(mask, bit) = 1")
    return set_bits.withColumn(
        output_col, _step_to_date(col("block") + col("bit"), 1)
    ).drop("mask", "bit")


def _find_block_islands(
    df: DataFrame, entity_col: str, date_col: Column | str, step_days: int
) -> DataFrame:
    """Return islands as ``(entity, first, last)`` step numbers, not yet merged across block boundaries."""
    masks = build_date_bitmasks(df, [entity_col], date_col, step_days).where(
        col("block").isNotNull()
    )
    return (
        masks.withColumn("bit", explode(sequence(lit(0), lit(_STEPS_PER_BLOCK - 1))))
        # An island starts at a set bit whose next lower bit is clear, and spans the consecutive set bits above it.
        .where("getbit(mask & ~shiftleft(mask, 1), bit) = 1")
        .select(
            entity_col,
            expr("block + bit").alias("first"),
            expr("shiftright(mask, bit)").alias("rest"),
        )
        .select(
            entity_col,
            "first",
            expr("first + bit_count(rest & ~(rest + 1)) - 1").alias("last"),
        )
    )


def _date_to_step(date_col: Column | str, step_days: int) -> Column:
    return floor((unix_date(date_col) + _DAYS_FROM_MONDAY_TO_EPOCH) / step_days)


def _step_to_date(step: Column, step_days: int) -> Column:
    return date_from_unix_date(
        (step * step_days - _DAYS_FROM_MONDAY_TO_EPOCH).cast("int")
    )
