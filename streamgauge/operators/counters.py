"""Host counters: flattening samples and dump files, resampling, roll-ups and as-of joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    struct,
    timestamp_seconds,
    when,
)

from streamgauge.functions import clock, json_values
from streamgauge.functions.conversions import finite_or_null, parse_iso_timestamp
from streamgauge.operators import batches
from streamgauge.operators.joins import lookup
from streamgauge.operators.json_lines import computed_once
from streamgauge.operators.ordered import with_preceding_aggregates, with_recent_events

CPU_COUNTER = "cpu_percent"

# The declared schema of a record in a dump file, and of its nested context.
DUMP_FIELDS = ("Time", "TimeGenerated", "Computer", "AdditionalContext")
DUMP_CONTEXT_FIELDS = {
    "InstanceName": ("instance_name", "string"),
    "TimeZone": ("time_zone", "string"),
    "Level": ("level", "bigint"),
    "CounterName": ("counter_name", "string"),
    "CounterValue": ("counter_value", "double"),
}


def flatten_samples(samples: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten samples and add `event_time`. Keeps duplicates and supports streaming input.

    Most agents leave `time_generated` empty, in which case `sample_time` is used.
    """
    with_event_time = samples.withColumn(
        "generated", parse_iso_timestamp("time_generated")
    ).withColumn(
        "event_time", coalesce("generated", parse_iso_timestamp("sample_time"))
    )
    time_source = when(isnotnull("generated"), "time_generated").when(
        isnotnull("event_time"), "sample_time"
    )
    return with_event_time.select(
        "sample_id",
        "event_time",
        time_source.alias("time_source"),
        "computer",
        "additional_context.instance_name",
        "additional_context.time_zone",
        "additional_context.level",
        "additional_context.counter_name",
        finite_or_null(col("additional_context.counter_value")).alias("counter_value"),
        *passthrough_cols,
    )


def filter_valid_samples(samples: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Drop samples missing a required field. Keeps duplicates and supports streaming input."""
    required_cols = ["event_time", "computer", "counter_name", "counter_value"]
    flattened = flatten_samples(samples, *passthrough_cols).select(
        "sample_id", *required_cols, *passthrough_cols
    )
    return computed_once(flattened, "event_time", col("event_time")).dropna()


def get_cpu_readings(samples: DataFrame) -> DataFrame:
    """Return valid CPU samples (`sample_id`, `ts`, `computer`, `cpu_percent`). Keeps duplicates."""
    cpu_samples = samples.filter(col("additional_context.counter_name") == CPU_COUNTER)
    return filter_valid_samples(cpu_samples).selectExpr(
        "sample_id", "event_time as ts", "computer", "counter_value as cpu_percent"
    )


def parse_dumps(files: DataFrame) -> DataFrame:
    """Parse each dump body into `records`; null unless it is a JSON object or array of objects."""
    body = col("body")
    as_array = when(body.rlike(r"\A\s*\{"), concat(lit("["), body, lit("]")))
    parsed = computed_once(
        files,
        "records",
        json_values.parse_objects(coalesce(as_array, body), DUMP_FIELDS),
    )
    is_single_document = as_array.isNull() | (size("records") == 1)
    return parsed.withColumn("records", when(is_single_document, col("records")))


def explode_dump_records(dumps: DataFrame) -> DataFrame:
    """Explode parsed dumps into flat, typed rows. An invalid value doesn't affect other fields."""
    context = json_values.nested(
        json_values.get_field("record", "AdditionalContext"), DUMP_CONTEXT_FIELDS
    )
    records = dumps.select("file_id", explode("records").alias("record"))
    return records.withColumn("context", context).select(
        "file_id",
        coalesce(
            json_values.get_typed_field("record", "TimeGenerated", "timestamp"),
            json_values.get_typed_field("record", "Time", "timestamp"),
        ).alias("event_time"),
        json_values.get_typed_field("record", "Computer").alias("computer"),
        *(
            json_values.get_typed_field("context", name, type_name).alias(column)
            for name, (column, type_name) in DUMP_CONTEXT_FIELDS.items()
        ),
    )


def resample_with_forward_fill(
    samples: DataFrame,
    slot_seconds: int = 5 * clock.MINUTE,
    max_fill_seconds: int = clock.HOUR,
) -> DataFrame:
    """Resample each series to fixed intervals, forward-filling for up to `max_fill_seconds`."""
    series_keys = ["computer", "counter_name"]
    slots = (
        filter_valid_samples(samples)
        .distinct()
        .groupBy(
            *series_keys,
            clock.time_bucket_index("event_time", slot_seconds).alias("slot"),
        )
        .agg(count("*").alias("samples"), avg("counter_value").alias("avg_value"))
    )
    slot = col("slot")
    previous_slot = col("previous.slot")
    with_previous = with_preceding_aggregates(
        slots,
        series_keys,
        order=["slot"],
        chunk=floor(slot / batches.CHUNK_WIDTH),
        previous=(F.max, struct("slot", "avg_value")),
    )
    last_filled_slot = least(slot - 1, previous_slot + max_fill_seconds // slot_seconds)
    output_slots = when(
        previous_slot < last_filled_slot,
        array_append(sequence(previous_slot + 1, last_filled_slot), slot),
    ).otherwise(array(slot))
    is_filled = col("covered") != slot
    return with_previous.withColumn("covered", explode(output_slots)).select(
        *series_keys,
        timestamp_seconds(col("covered") * slot_seconds).alias("slot_start"),
        when(is_filled, 0).otherwise(col("samples")).alias("samples"),
        when(is_filled, col("previous.avg_value"))
        .otherwise(col("avg_value"))
        .alias("avg_value"),
        is_filled.alias("is_filled"),
    )


def join_latest_cpu_reading(
    progress: DataFrame,
    sessions: DataFrame,
    samples: DataFrame,
    max_age_seconds: int = 15 * clock.MINUTE,
) -> DataFrame:
    """As-of join each micro-batch to its host's latest CPU reading within `max_age_seconds`."""
    hosts = sessions.select("session_id", "computer")
    progress_with_host = lookup(
        progress, hosts, ["session_id"], spread_by=["run_id", "batch_id"]
    )
    unique_batches = batches.deduplicate(
        progress_with_host, "batch_duration", "computer", "ts"
    )
    reading = F.max(struct("ts", "sample_id", "cpu_percent")).alias("reading")
    readings = get_cpu_readings(samples).groupBy("computer", "ts").agg(reading)
    return with_recent_events(
        unique_batches, readings, "computer", max_age_seconds, latest=["reading"]
    ).selectExpr(
        "run_id",
        "batch_id",
        "batch_duration",
        "computer",
        "reading.sample_id",
        "reading.ts as sampled_at",
        "reading.cpu_percent",
    )


def hourly_updates(usable_samples: DataFrame) -> DataFrame:
    """Convert valid, deduplicated samples to partial aggregates for `combine_hours`."""
    return usable_samples.withColumn(
        "hour_start", clock.utc_hour("event_time")
    ).selectExpr(
        "computer",
        "counter_name",
        "hour_start",
        "1L as samples",
        "counter_value as min_value",
        "counter_value as max_value",
        "counter_value as value_sum",
        "delivery as first_delivery",
        "delivery as last_delivery",
    )


def combine_hours(updates: DataFrame) -> DataFrame:
    """Merge partial aggregates per series and hour. Keeps the sum because means can't be merged."""
    return updates.groupBy("computer", "counter_name", "hour_start").agg(
        F.sum("samples").alias("samples"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("value_sum").alias("value_sum"),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )
