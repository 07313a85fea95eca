"""Micro-batch progress transformations: throughput, latency, backlog and completeness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    lower,
    map_entries,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from streamgauge.functions import clock, conversions
from streamgauge.operators.joins import lookup
from streamgauge.operators.ordered import merge_intervals, with_preceding_aggregates

# The name under which monitored streams report `cnt` and `avg_value` for each batch.
METRIC_NAME = "metric"

# Ordered operations are partitioned into chunks of this many batch ids or milliseconds of duration.
CHUNK_WIDTH = 16_384


def deduplicate(progress: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `run_id`, `batch_id` and the given columns, and drop duplicate rows."""
    return progress.select("run_id", "batch_id", *columns).distinct()


def metric(name: str = METRIC_NAME) -> Column:
    """Return the named observed metric's fields as strings, or null if it wasn't reported."""
    return try_element_at("observed_metrics", lit(name))


def metric_columns(name: str = METRIC_NAME) -> list[Column]:
    """Cast the metric's `cnt` and `avg_value` to numbers. An empty batch has a null mean."""
    return [
        conversions.bigint(metric(name)["cnt"]).alias("cnt"),
        conversions.double(metric(name)["avg_value"]).alias("avg_value"),
    ]


def is_behind() -> Column:
    """Return whether the input rate exceeds the processing rate, or null if either is invalid."""
    input_rate = conversions.finite_or_null(col("input_rows_per_second"))
    return input_rate > conversions.finite_or_null(col("processed_rows_per_second"))


def observed_metrics(progress: DataFrame, name: str = METRIC_NAME) -> DataFrame:
    """Return one typed row per batch that reported the metric, with its query id and name."""
    with_metric = progress.filter(metric(name).isNotNull())
    return deduplicate(
        with_metric, "query_id", "query_name", "ts", *metric_columns(name)
    )


def run_totals(progress: DataFrame, name: str = METRIC_NAME) -> DataFrame:
    """Roll the per-batch metric up to one row per run.

    `overall_avg_value` weights batches equally; `weighted_avg_value` weights them by row count.
    A batch with a null mean contributes to `total_rows` but not to `num_batches`.
    """
    weight = when(isnotnull("avg_value"), col("cnt"))
    weighted_sum = F.sum(col("avg_value") * col("cnt"))
    return (
        deduplicate(progress, *metric_columns(name))
        .groupBy("run_id")
        .agg(
            coalesce(F.sum("cnt"), lit(0)).alias("total_rows"),
            count("avg_value").alias("num_batches"),
            coalesce(avg("avg_value"), lit(0.0)).alias("overall_avg_value"),
            try_divide(weighted_sum, F.sum(weight)).alias("weighted_avg_value"),
        )
    )


def hourly_throughput(progress: DataFrame) -> DataFrame:
    """Aggregate batch counts, rows, busy time and rates by query and batch start hour."""
    batches = deduplicate(
        progress,
        "query_id",
        clock.utc_hour("ts").alias("hour_start"),
        "num_input_rows",
        "batch_duration",
        conversions.finite_or_null(col("input_rows_per_second")).alias("input_rate"),
    )
    input_rows = F.sum("num_input_rows")
    busy_ms = F.sum("batch_duration")
    return batches.groupBy("query_id", "hour_start").agg(
        count("*").alias("batches"),
        count_if(col("num_input_rows") == 0).alias("empty_batches"),
        count_distinct("run_id").alias("runs"),
        input_rows.alias("input_rows"),
        busy_ms.alias("busy_ms"),
        _rows_per_second(input_rows, busy_ms).alias("rows_per_busy_second"),
        F.max("input_rate").alias("peak_input_rate"),
    )


def duration_percentiles(
    progress: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of non-empty batch durations per query name and day.

    Each group's duration histogram is split into chunks of bounded size. Cumulative counts locate
    the chunk containing each rank, so no task has to sort all durations of a group.
    """
    group_keys = ["query_name", "batch_date"]
    batches = deduplicate(
        progress.filter("num_input_rows > 0"),
        "query_name",
        clock.utc_date("ts").alias("batch_date"),
        "batch_duration",
    )
    slowest_first = struct(bitwise_not("batch_duration"), "run_id", "batch_id")
    chunks = (
        batches.groupBy(*group_keys, "batch_duration")
        .agg(count("*").alias("size"), F.min(slowest_first).alias("slowest"))
        .groupBy(*group_keys, floor(col("batch_duration") / CHUNK_WIDTH).alias("chunk"))
        .agg(
            sort_array(collect_list(struct("batch_duration", "size"))).alias("bins"),
            F.sum("size").alias("size"),
            F.min("slowest").alias("slowest"),
            F.max("batch_duration").alias("longest"),
        )
    )
    group_window = Window.partitionBy(*group_keys)
    ranked = chunks.withColumns(
        {
            "batches": F.sum("size").over(group_window),
            "shorter": F.sum("size").over(group_window.orderBy("chunk")) - col("size"),
        }
    )

    def percentile(percent: int) -> Column:
        rank = expr(f"({percent} * batches + 99) div 100 - shorter")
        duration = when(
            rank.between(1, col("size")), _duration_at_rank(rank, col("bins"))
        )
        return F.max(duration).alias(f"p{percent}_ms")

    return ranked.groupBy(*group_keys, "batches").agg(
        *map(percentile, percentiles),
        F.max("longest").alias("max_ms"),
        F.min("slowest")["run_id"].alias("slowest_run_id"),
        F.min("slowest")["batch_id"].alias("slowest_batch_id"),
    )


def phase_breakdown(progress: DataFrame) -> DataFrame:
    """Break down each query's batch time by phase, excluding the `triggerExecution` total."""
    phases = F.filter(
        map_entries("duration_ms"),
        lambda entry: entry["value"].isNotNull() & (entry["key"] != "triggerExecution"),
    )
    sort_keys = transform(
        "phases",
        lambda entry: struct(bitwise_not(entry["value"]), entry["key"].alias("name")),
    )
    phase_durations = (
        deduplicate(progress, "query_id", sort_array(phases).alias("phases"))
        .withColumn("longest", array_min(sort_keys)["name"])
        .select("query_id", "longest", inline("phases").alias("phase", "ms"))
    )
    query_ms = F.sum(F.sum("ms")).over(Window.partitionBy("query_id"))
    return phase_durations.groupBy("query_id", "phase").agg(
        count("*").alias("batches"),
        F.sum("ms").alias("total_ms"),
        F.max("ms").alias("max_ms"),
        try_divide(F.sum("ms"), query_ms).alias("time_share"),
        count_if(col("phase") == col("longest")).alias("longest_in"),
    )


def find_backlog_episodes(progress: DataFrame, min_batches: int = 3) -> DataFrame:
    """Find ranges of consecutive batches where a run's input rate exceeds its processing rate."""
    lagging_batches = deduplicate(
        progress.filter(is_behind()),
        "ts",
        "batch_duration",
        "num_input_rows",
        "input_rows_per_second",
    )
    intervals = lagging_batches.withColumns(
        {
            "low": col("batch_id"),
            "high": col("batch_id"),
            "first": struct("batch_id", "ts"),
            "last": struct(
                "batch_id", clock.plus_millis("ts", "batch_duration").alias("end")
            ),
        }
    )
    episodes = merge_intervals(
        intervals,
        ["run_id"],
        gap=1,
        chunk_width=CHUNK_WIDTH,
        first=F.min,
        last=F.max,
        num_input_rows=F.sum,
        input_rows_per_second=F.max,
    )
    return episodes.selectExpr(
        "run_id",
        "low as first_batch_id",
        "high as last_batch_id",
        "high - low + 1 as batches",
        "first.ts as started_at",
        "last.end as ended_at",
        "num_input_rows as input_rows",
        "input_rows_per_second as peak_input_rate",
    ).filter(col("batches") >= min_batches)


def find_batch_id_gaps(progress: DataFrame) -> DataFrame:
    """Find each query's missing batch id ranges and the ids reported by more than one run."""
    run_counts = (
        deduplicate(progress, "query_id")
        .groupBy("query_id", "batch_id")
        .agg(count("*").alias("runs"))
    )
    batch_id = col("batch_id")
    previous_id = col("previous_id")
    with_previous = with_preceding_aggregates(
        run_counts,
        ["query_id"],
        order=["batch_id"],
        chunk=floor(batch_id / CHUNK_WIDTH),
        previous_id=(F.max, batch_id),
    )

    def build_finding(
        kind: str, first_id: Column, last_id: Column, run_count: Column
    ) -> Column:
        return struct(
            first_id.alias("first_batch_id"),
            last_id.alias("last_batch_id"),
            lit(kind).alias("kind"),
            (last_id - first_id + 1).alias("batch_count"),
            run_count.cast("bigint").alias("runs"),
        )

    missing = build_finding("missing", previous_id + 1, batch_id - 1, lit(0))
    replayed = build_finding("replayed", batch_id, batch_id, col("runs"))
    findings = array(
        when(previous_id + 1 < batch_id, missing), when(col("runs") > 1, replayed)
    )
    return with_previous.select("query_id", inline(findings)).filter("kind is not null")


def find_offset_discontinuities(progress: DataFrame) -> DataFrame:
    """Find sources whose start offset differs from the end offset of the query's previous batch.

    For a replayed batch id, the latest record is used. Each record is emitted under its own batch
    id and the next one, so a single aggregation both deduplicates and pairs the records.
    """
    stacked_offsets = progress.selectExpr(
        "query_id",
        "struct(ts, run_id) as recency",
        """stack(
            2,
            batch_id, true, sources.start_offset, sources.description,
            try_add(batch_id, 1), false, sources.end_offset, null
        ) as (batch_id, is_later, offsets, descriptions)""",
    )
    offset_record = struct("recency", "offsets", "descriptions")
    return (
        stacked_offsets.groupBy("query_id", "batch_id")
        .agg(
            F.max(when(col("is_later"), offset_record)).alias("later"),
            F.max(when(~col("is_later"), offset_record)).alias("earlier"),
        )
        .select("*", posexplode("later.offsets").alias("pos", "start_offset"))
        .selectExpr(
            "query_id",
            "batch_id",
            "pos + 1 as source_no",
            "later.recency.run_id",
            "get(later.descriptions, pos) as description",
            "get(earlier.offsets, pos) as previous_end_offset",
            "start_offset",
            "later.recency.run_id != earlier.recency.run_id as after_restart",
        )
        .filter("previous_end_offset != start_offset")
    )


def compute_throughput_by_feature(
    progress: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute throughput per query name and cluster feature, and its ratio to the query's mean."""
    non_empty_batches = progress.filter("num_input_rows > 0 and batch_duration > 0")
    per_session = (
        deduplicate(
            non_empty_batches,
            "query_name",
            "session_id",
            "num_input_rows",
            "batch_duration",
        )
        .groupBy("query_name", "session_id")
        .agg(
            count("*").alias("batches"),
            F.sum("num_input_rows").alias("rows"),
            F.sum("batch_duration").alias("ms"),
        )
    )
    features = sessions.select("session_id", "cluster_feature")
    feature = coalesce(lower("cluster_feature"), lit("unknown"))
    rows = F.sum("rows")
    ms = F.sum("ms")
    query_window = Window.partitionBy("query_name")
    baseline_throughput = _rows_per_second(
        F.sum(rows).over(query_window), F.sum(ms).over(query_window)
    )
    return (
        lookup(per_session, features, ["session_id"], spread_by=["query_name"])
        .groupBy("query_name", feature.alias("cluster_feature"))
        .agg(
            F.sum("batches").alias("batches"),
            count("*").alias("sessions"),
            rows.alias("input_rows"),
            _rows_per_second(rows, ms).alias("rows_per_second"),
            (_rows_per_second(rows, ms) / baseline_throughput).alias("relative_speed"),
        )
    )


def status_updates(progress: DataFrame) -> DataFrame:
    """Convert deduplicated progress records to status rows for `combine_status`."""
    return progress.selectExpr(
        "query_id",
        "query_name",
        "run_id as last_run_id",
        "batch_id as last_batch_id",
        "ts as last_ts",
        "num_input_rows as last_input_rows",
        "ts as first_ts",
        "1L as batches",
        "num_input_rows as input_rows",
    )


def combine_status(updates: DataFrame) -> DataFrame:
    """Merge status updates into one row per query with its latest state and cumulative totals."""
    state = struct(
        "query_name", "last_run_id", "last_batch_id", "last_ts", "last_input_rows"
    )
    return (
        updates.groupBy("query_id")
        .agg(
            max_by(state, struct("last_ts", "last_batch_id", "last_run_id")).alias(
                "state"
            ),
            F.min("first_ts").alias("first_ts"),
            F.sum("batches").alias("batches"),
            F.sum("input_rows").alias("input_rows"),
        )
        .select("query_id", "state.*", "first_ts", "batches", "input_rows")
    )


def _duration_at_rank(rank: Column, bins: Column) -> Column:
    """Return the duration at the given 1-based rank in a sorted histogram."""

    def build_state(remaining: Column, duration: Column) -> Column:
        return struct(remaining.alias("left"), duration.alias("duration"))

    def consume_bin(acc: Column, next_bin: Column) -> Column:
        next_state = build_state(
            acc["left"] - next_bin["size"], next_bin["batch_duration"]
        )
        return when(acc["left"] > 0, next_state).otherwise(acc)

    return aggregate(bins, build_state(rank, lit(None).cast("bigint")), consume_bin)[
        "duration"
    ]


def _rows_per_second(row_count: Column, duration_ms: Column) -> Column:
    return try_divide(row_count * 1_000.0, duration_ms)
