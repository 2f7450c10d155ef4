"""Earliest-deadline-first (EDF) scheduling of single-slot blocks, partitioned by slot range.

The result matches a sequential EDF schedule. A block that overflows its range when the queue starts
empty also overflows it when there is a backlog. The range's other pending blocks are scheduled in
deadline order, up to its capacity. An independent trial run per range plus one pass over the ranges
therefore determines each block's final range. Each range is then scheduled independently.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from ridetally.llm.runtime import store

_BLOCK_FIELDS = ("deadline", "stream", "block", "release")
_QUEUE_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in _BLOCK_FIELDS)}>>"


def assign_slots(blocks: DataFrame) -> DataFrame:
    """Assign a `slot` to each block, given long columns `stream`, `block`, `release` and `deadline`.

    All deadlines must be feasible. Ties are broken by lowest stream, and a slot stays empty if no
    released block is pending. The choice of range boundaries does not affect the result.
    """
    range_bounds = _compute_range_bounds(blocks)
    bounds = lit(range_bounds).cast("array<long>")
    range_index = col("part")
    start = get(bounds, range_index)
    stop = get(bounds, range_index + 1)
    partitioned = blocks.withColumn(
        "part", _find_range_index(col("release"), bounds, len(range_bounds))
    )
    trial_schedule = store(_schedule_ranges(partitioned, start, stop), "mix-trial")

    local_blocks = trial_schedule.filter(col("deadline") <= stop).drop("slot")
    cross_range_arrivals = (
        trial_schedule.filter(col("deadline") > stop)
        .groupBy((range_index + (col("slot") >= stop).cast("int")).alias("part"))
        .agg(collect_list(struct(*_BLOCK_FIELDS)).alias("arrivals"))
    )
    free_slots = stop - start - coalesce("count", lit(0))
    ranges = (
        blocks.sparkSession.range(len(range_bounds) - 1)
        .select(col("id").cast("int").alias("part"))
        .join(local_blocks.groupBy("part").count(), "part", "left")
        .join(cross_range_arrivals, "part", "left")
        .select(range_index.alias("time"), free_slots.alias("room"), "arrivals")
    )
    cross_range_blocks = _simulate_priority_queue(ranges).select(
        col("time").alias("part"), *_BLOCK_FIELDS
    )
    return _schedule_ranges(
        local_blocks.unionByName(cross_range_blocks), start, stop
    ).drop("part")


def _compute_range_bounds(blocks: DataFrame) -> list[int]:
    """Return bounds that split n blocks by release time into about sqrt(n) balanced ranges."""
    n_blocks, max_deadline = blocks.agg(count("*"), F.max("deadline")).first()
    if not n_blocks:
        return [0]
    n_ranges = math.isqrt(n_blocks)
    quantiles = percentile_approx(
        "release", [n / n_ranges for n in range(n_ranges)], 10 * n_ranges
    )
    return sorted({0, *blocks.agg(quantiles).first()[0], max_deadline})


def _find_range_index(slot: Column, bounds: Column, n_bounds: int) -> Column:
    """Return the index of the last bound at or before `slot`, using binary search."""

    def advance(index: Column, stride: Column) -> Column:
        return when(get(bounds, index + stride) <= slot, index + stride).otherwise(
            index
        )

    strides = [1 << n for n in reversed(range(n_bounds.bit_length()))]
    return aggregate(lit(strides), lit(0), advance)


def _schedule_ranges(blocks: DataFrame, start: Column, stop: Column) -> DataFrame:
    """Schedule each `part` independently. Overflow blocks get slots starting at its `stop`."""
    window = Window.partitionBy("part").orderBy("time")
    next_time = coalesce(
        lead("time").over(window), stop + F.sum(size("arrivals")).over(window)
    )
    steps = (
        blocks.repartition("part")
        .groupBy("part", greatest("release", start).alias("time"))
        .agg(collect_list(struct(*_BLOCK_FIELDS)).alias("arrivals"))
        .withColumn("room", next_time - col("time"))
    )
    slot = col("time") + col("turn")
    return _simulate_priority_queue(steps, "part").select(
        "part", *_BLOCK_FIELDS, slot.alias("slot")
    )


def _simulate_priority_queue(steps: DataFrame, *keys: str) -> DataFrame:
    """Simulate an EDF queue per key: at each `time`, push `arrivals` and pop up to `room` blocks.

    Returns each block with the `time` it was dequeued and its position within that step (`turn`).
    """
    empty_queue = array().cast(_QUEUE_SCHEMA)

    def advance(state: Column, step: Column) -> Column:
        arrivals = coalesce(step.arrivals, empty_queue)
        queue = sort_array(concat(state.waiting, arrivals))
        queue_size = size(state.waiting) + size(arrivals)
        n_dequeued = least(step.room, queue_size).cast("int")
        served = concat(state.served, array(F.slice(queue, 1, n_dequeued)))
        return struct(
            F.slice(queue, n_dequeued + 1, queue_size).alias("waiting"),
            served.alias("served"),
        )

    initial_state = struct(
        empty_queue.alias("waiting"),
        array().cast(f"array<{_QUEUE_SCHEMA}>").alias("served"),
    )
    sorted_steps = sort_array(collect_list(struct("time", "room", "arrivals")))
    return (
        steps.groupBy(*keys)
        .agg(sorted_steps.alias("steps"))
        .select(
            *keys,
            "steps.time",
            aggregate("steps", initial_state, advance).served.alias("served"),
        )
        .select(*keys, inline(arrays_zip("time", "served")))
        .select(*keys, "time", posexplode("served").alias("turn", "item"))
        .select(*keys, "time", "turn", "item.*")
    )
