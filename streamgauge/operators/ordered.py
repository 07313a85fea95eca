"""Skew-resistant, order-dependent operations per key.

A window partitioned by run, query, session or computer sorts all rows of a key in one task, and
a hot key can account for a third of a table. These operators split each key into ordered chunks,
process the chunks in parallel, and exchange only one or two rows per chunk.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    try_subtract,
    unix_micros,
    when,
    xxhash64,
)

from streamgauge.functions.clock import MICROS_PER_SECOND, time_bucket_index
from streamgauge.operators.joins import lookup

# An aggregate that can combine its own partial results and ignores nulls: F.sum, F.min or F.max.
Reducer = Callable[[str], Column]

_OPENS, _EVENT, _CLOSES = -1, 0, 1


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    **aggregates: tuple[Reducer, Column],
) -> DataFrame:
    """Add aggregates over all preceding rows with the same key; null for a key's first row.

    `chunk` must be non-decreasing along `order`. Sum a literal 1 to number the rows, or take the
    maximum of a struct that starts with the order columns to get the previous row.
    """
    reducers = {name: reducer for name, (reducer, _) in aggregates.items()}
    values = {name: value for name, (_, value) in aggregates.items()}

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        return {
            name: reducer(name).over(_preceding_rows_window(window))
            for name, reducer in reducers.items()
        }

    chunked = df.withColumns({"_chunk": chunk, "_is_row": lit(True), **values})
    preceding_chunk_aggregates = (
        chunked.groupBy(*keys, "_chunk")
        .agg(*_build_aggregates(reducers), lit(False).alias("_is_row"))
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("_chunk")))
    )
    return (
        chunked.unionByName(preceding_chunk_aggregates, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*keys, "_chunk").orderBy("_is_row", *order)
            )
        )
        .filter("_is_row")
        .drop("_chunk", "_is_row")
    )


def merge_intervals(
    df: DataFrame, keys: Sequence[str], gap: int, chunk_width: int, **reducers: Reducer
) -> DataFrame:
    """Merge each key's [`low`, `high`] intervals that overlap or are at most `gap` apart.

    Returns the keys, `low`, `high` and the columns aggregated by `reducers`. Intervals are merged
    within chunks first. Only those near a chunk boundary, at most two per chunk, are then merged
    across chunks.
    """

    def get_chunk_index(column: str) -> Column:
        return expr(f"({column} - pmod({column}, {chunk_width})) div {chunk_width}")

    chunk_low = col("_chunk") * chunk_width
    chunk_high = chunk_low + (chunk_width - 1)
    is_first_segment = col("low") >= chunk_low
    segments = df.withColumn(
        "_chunk", explode(sequence(get_chunk_index("low"), get_chunk_index("high")))
    ).withColumns(
        {
            "low": greatest("low", chunk_low),
            "high": least("high", chunk_high),
            **{name: when(is_first_segment, col(name)) for name in reducers},
        }
    )
    is_interior = (col("low") - chunk_low >= gap) & (chunk_high - col("high") >= gap)
    merged_per_chunk = _merge_group_intervals(
        segments, [*keys, "_chunk"], gap, reducers
    )
    regrouped = merged_per_chunk.withColumn("_chunk", when(is_interior, col("_chunk")))
    return _merge_group_intervals(regrouped, [*keys, "_chunk"], gap, reducers).drop(
        "_chunk"
    )


def filter_events_near_probes(
    events: DataFrame,
    probes: DataFrame,
    key: str,
    lookback_seconds: int,
    spread_by: Sequence[str],
) -> DataFrame:
    """Filter events to the time buckets that `with_recent_events` reads for these probes.

    When probes are sparse, this removes most events before the downstream shuffles.
    """
    bucket = time_bucket_index("ts", lookback_seconds)
    probe_buckets = probes.select(
        key, explode(array(bucket - 1, bucket)).alias("_slot")
    ).distinct()
    bucketed_events = events.withColumn("_slot", bucket)
    return lookup(
        bucketed_events, probe_buckets, [key, "_slot"], spread_by, "semi"
    ).drop("_slot")


def with_recent_events(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    lookback_seconds: int,
    sums: Sequence[str] = (),
    latest: Sequence[str] = (),
) -> DataFrame:
    """For each probe, aggregate events with the same key in the lookback window ending at its `ts`.

    The `sums` columns are summed, defaulting to 0 if there are no events. The `latest` columns are
    structs that start with the event's `ts`; taking their maximum gives an as-of join.
    Probes must be distinct rows. To avoid a range join, probes and events are unioned and sorted
    per key and time bucket, and each sum is the difference of two running totals.
    """
    ts_micros = unix_micros("ts")
    window_start = ts_micros - lookback_seconds * MICROS_PER_SECOND
    bucket = time_bucket_index("ts", lookback_seconds)
    # Probes with a null key match no events, so hash them across partitions to avoid skew.
    probe_bucket = when(isnull(key), xxhash64(*probes.columns)).otherwise(bucket)
    boundary_micros = when(col("_step") == _OPENS, window_start).otherwise(ts_micros)
    boundaries = probes.withColumn(
        "_step", explode(lit([_OPENS, _CLOSES] if sums else [_CLOSES]))
    ).withColumns({"_slot": probe_bucket, "_at": boundary_micros})
    # An event can fall in the lookback window of probes in its own bucket or the next one.
    replicated_events = events.filter(col(key).isNotNull()).select(
        key,
        *sums,
        *latest,
        ts_micros.alias("_at"),
        lit(_EVENT).alias("_step"),
        explode(array(bucket, bucket + 1)).alias("_slot"),
    )
    window = _preceding_rows_window(
        Window.partitionBy(key, "_slot").orderBy("_at", "_step")
    )
    running_aggregates = {name: F.sum(name).over(window) for name in sums}
    running_aggregates |= {name: F.max(name).over(window) for name in latest}
    aggregated = (
        boundaries.unionByName(replicated_events, allowMissingColumns=True)
        .withColumns(running_aggregates)
        .filter(col("_step") != _EVENT)
    )
    if sums:
        aggregated = aggregated.groupBy(*probes.columns, "_slot").agg(
            *[expr(f"coalesce(sum(_step * {name}), 0)").alias(name) for name in sums],
            *[F.max(name).alias(name) for name in latest],
        )
    latest_in_window = [
        when(unix_micros(f"{name}.ts") >= window_start, col(name)).alias(name)
        for name in latest
    ]
    return aggregated.select(*probes.columns, *sums, *latest_in_window)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _build_aggregates(reducers: Mapping[str, Reducer]) -> list[Column]:
    return [reducer(name).alias(name) for name, reducer in reducers.items()]


def _merge_group_intervals(
    df: DataFrame, keys: Sequence[str], gap: int, reducers: Mapping[str, Reducer]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("low")
    is_within_gap = (
        try_subtract("low", F.max("high").over(_preceding_rows_window(window))) <= gap
    )
    return (
        df.withColumn("_opens", when(is_within_gap, None).otherwise(col("low")))
        .withColumn("_span", F.max("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(F.max("high").alias("high"), *_build_aggregates(reducers))
        .withColumnRenamed("_span", "low")
    )
