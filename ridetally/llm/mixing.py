"""Interleave sources in target proportions using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks. Block j (zero-based) of a source with weight w is
released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned to the
released block with the earliest deadline. After any t slots, the number of blocks scheduled for a
source differs from w * t by less than one.

Weights are exact fractions over a common denominator, the period, which can be very large.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ridetally.llm.columns import ceil_div, floor_div, text_hash
from ridetally.llm.runtime import get_shuffle_partitions, store
from ridetally.llm.scheduling import assign_slots

Weights = Mapping[str | None, float] | DataFrame

BLOCK_DOCUMENTS = 4
_BIG_INTEGER_TYPE = "decimal(38, 0)"
_MAX_BLOCKS_PER_ARRAY = 1024
_STREAM = "_llm_stream"
_RANGE = "_llm_range"
_DRAW = "_llm_draw"
_BEFORE = "_llm_before"
_NAME = "_llm_name"
_BLOCK = "_llm_block"
_PLACE = "_llm_place"


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a stream that interleaves sources by target weight.

    `weights` is a mapping, or a DataFrame with one row per `source` and an integer `weight`.
    Deadline ties are broken by source order: insertion order for a mapping, and ascending with
    nulls last for a DataFrame.

    Null and unlisted sources share the weight under the key None. Weights need not sum to 1 and are
    never rounded; weights of sources with no documents are ignored. The mix ends at the first slot
    whose source is exhausted, since the target proportions cannot be met after that. Only a
    source's last block may be partial. It has the same deadline as a full block, so it is included
    if it is released by the end of the mix. Slots after the end may be empty. Duplicate rows each
    get their own position.

    Adds or replaces `target_weight`, `block`, `release`, `deadline`, `slot`, `position` (the unique
    stream order) and `selected` (whether the row is in the mix). Documents from an unweighted
    source have weight 0 and a null slot, and are not selected. IDs and texts only seed the shuffle
    and may be null, empty or long. Empty input produces empty output.
    """
    streams = store(_build_source_streams(docs.sparkSession, weights), "mix-streams")
    keyed_docs = _with_random_keys(docs, streams, seed)
    range_counts = store(keyed_docs.groupBy(_STREAM, _RANGE).count(), "mix-ranges")
    stream_sizes = range_counts.groupBy(_STREAM).agg(F.sum("count").alias("size"))
    active_streams = stream_sizes.join(streams.filter(col("weight") > 0), _STREAM)
    active_streams = store(
        active_streams.select(col(_STREAM).alias("stream"), "size", "weight"),
        "mix-sizes",
    )

    placement = col(_PLACE)
    output_columns = {
        "block": col(_BLOCK),
        "target_weight": coalesce(placement.target_weight, lit(0.0)),
        "release": placement.release,
        "deadline": placement.deadline,
        "slot": placement.slot,
        "position": placement.slot * block_documents + col(_BEFORE) % block_documents,
        "selected": coalesce(placement.selected, lit(False)),
    }
    return (
        _with_source_ranks(keyed_docs.drop(_PLACE), range_counts)
        .withColumn(_BLOCK, floor_div(col(_BEFORE), block_documents))
        .join(
            _assign_block_positions(active_streams, block_documents),
            [_STREAM, _BLOCK],
            "left",
        )
        .withColumns(output_columns)
        .drop(_STREAM, _RANGE, _DRAW, _BEFORE, _BLOCK, _PLACE)
    )


def compute_capped_weights(docs: DataFrame, max_ratio: float = 2.0) -> DataFrame:
    """Weight each source by its document count, capped at `max_ratio` times the mean count.

    Returns `source` and `weight` for every source, including null. Weights are scaled to integers
    by multiplying by the denominator of the cap.
    """
    source_counts = store(docs.groupBy("source").count(), "source-sizes")
    num_sources, num_docs = source_counts.agg(count("*"), F.sum("count")).first()
    cap = Fraction(str(max_ratio)) * Fraction(num_docs or 0, num_sources or 1)
    limit, scale = (
        lit(str(part)).cast(_BIG_INTEGER_TYPE) for part in cap.as_integer_ratio()
    )
    return source_counts.select(
        "source", least(col("count") * scale, limit).alias("weight")
    )


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers with exactly the same proportions as `weights`."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights cannot be negative")
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights) or 1
    period = math.lcm(*((weight / total).denominator for weight in exact_weights))
    return [int(weight / total * period) for weight in exact_weights]


def _build_source_streams(spark: SparkSession, weights: Weights) -> DataFrame:
    """Return each source's name, integer `weight` and stream ID, which is used to break ties."""
    if isinstance(weights, DataFrame):
        raw_weight = col("weight")
        weight_error = raise_error("weights must be whole and not negative")
        weight = when(
            (raw_weight >= 0) & (raw_weight % 1 == 0),
            raw_weight.cast(_BIG_INTEGER_TYPE),
        ).otherwise(weight_error)
        sources = weights.select(
            col("source").cast("string").alias(_NAME), weight.alias("weight")
        )
        sorted_sources = sources.orderBy(asc_nulls_last(_NAME))
        return sorted_sources.withColumn(_STREAM, monotonically_increasing_id())
    names = lit(list(weights)).cast("array<string>")
    weight_strings = lit(
        [str(value) for value in to_integer_weights(list(weights.values()))]
    )
    sources = spark.range(1, numPartitions=1).select(
        posexplode(names).alias(_STREAM, _NAME)
    )
    weight = get(weight_strings.cast("array<string>"), col(_STREAM)).try_cast(
        _BIG_INTEGER_TYPE
    )
    weight = coalesce(weight, raise_error("weights need more than 38 digits"))
    return sources.select(col(_STREAM).cast("long"), _NAME, weight.alias("weight"))


def _assign_block_positions(streams: DataFrame, block_documents: int) -> DataFrame:
    """Assign each block a slot in the mix, given streams with a `size` and a positive `weight`."""
    block = col("block")
    size = col("size")
    weight = col("weight")
    num_blocks = ceil_div(size, block_documents)
    max_exprs = F.max(num_blocks + 2), F.max((num_blocks + 1) / weight.cast("double"))
    total_weight, max_blocks, max_periods = (
        value or 0 for value in streams.agg(F.sum(weight), *max_exprs).first()
    )
    if (
        max_blocks * int(total_weight) >= 10**38
        or max_periods * int(total_weight) * block_documents >= 2**62
    ):
        raise ValueError("weights are too far apart for positions of 64 bits")
    period = lit(str(total_weight)).cast(_BIG_INTEGER_TYPE)

    blocks = store(_blocks(streams, num_blocks, period), "mix-blocks")
    schedule = store(assign_slots(blocks).join(streams, "stream"), "mix-schedule")
    end_slot = schedule.filter(block == num_blocks).agg(F.min("slot")).first()[0] or 0
    is_partial = (block + 1) * block_documents > size
    selected = (
        (col("slot") < end_slot) | (is_partial & (col("release") <= end_slot))
    ).alias("selected")
    target_weight = (weight.cast("double") / period.cast("double")).alias(
        "target_weight"
    )
    placement = struct(target_weight, "release", "deadline", "slot", selected)
    return schedule.select("stream", "block", placement).toDF(_STREAM, _BLOCK, _PLACE)


def _blocks(streams: DataFrame, last_block: Column, period: Column) -> DataFrame:
    """Compute the release and deadline of each stream's blocks, up to `last_block` inclusive."""
    block = col("block")
    weight = col("weight")
    chunk_start = col("first")
    chunk_starts = sequence(
        lit(0).cast("long"), last_block, lit(_MAX_BLOCKS_PER_ARRAY).cast("long")
    )
    block_ids = sequence(
        chunk_start, least(chunk_start + _MAX_BLOCKS_PER_ARRAY - 1, last_block)
    )
    release = call_function("div", block * period, weight)
    deadline = call_function("div", (block + 1) * period + weight - 1, weight)
    return (
        streams.withColumn("first", explode(chunk_starts))
        .repartition("stream", "first")
        .withColumn("block", explode(block_ids))
        .select("stream", "block", release.alias("release"), deadline.alias("deadline"))
    )


def _with_random_keys(docs: DataFrame, streams: DataFrame, seed: int) -> DataFrame:
    """Add the stream ID, a deterministic random sort key and the key's range bucket."""
    default_stream_id = (
        streams.filter(col(_NAME).isNull()).agg(F.min(_STREAM)).first()[0]
    )
    join_condition = col("source").cast("string") == col(_NAME)
    joined = docs.drop(_NAME, _STREAM).join(
        streams.select(_NAME, _STREAM), join_condition, "left"
    )
    random_key = shiftrightunsigned(xxhash64("doc_id", text_hash(), lit(seed)), 2)
    range_width = (1 << 62) // (4 * get_shuffle_partitions(docs.sparkSession))
    stream_id = coalesce(_STREAM, lit(default_stream_id), lit(-1))
    key_columns = {
        _STREAM: stream_id,
        _DRAW: random_key,
        _RANGE: floor_div(random_key, range_width),
    }
    return joined.withColumns(key_columns).drop(_NAME)


def _with_source_ranks(keyed_docs: DataFrame, range_counts: DataFrame) -> DataFrame:
    """Add a zero-based rank per source, computed by key range so no task sorts a whole source."""
    offset = F.sum("count").over(Window.partitionBy(_STREAM).orderBy(_RANGE)) - col(
        "count"
    )
    offsets = range_counts.select(_STREAM, _RANGE, offset.alias(_BEFORE))
    rank_in_range = row_number().over(
        Window.partitionBy(_STREAM, _RANGE).orderBy(_DRAW, "doc_id")
    )
    with_offsets = keyed_docs.drop(_BEFORE).join(offsets, [_STREAM, _RANGE], "left")
    return with_offsets.withColumn(_BEFORE, col(_BEFORE) + rank_in_range - 1)
