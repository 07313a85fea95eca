"""Parse, validate and deduplicate taxi trips from raw JSON lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    max_by,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from streamgauge.functions import clock, json_values
from streamgauge.operators.joins import lookup
from streamgauge.operators.json_lines import (
    is_blank,
    parse_object_lines,
    parse_json_lines,
)
from streamgauge.operators.json_profile import get_file_arrivals
from streamgauge.storage.workspace import materialize

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
TIME_COLUMNS = (PICKUP, DROPOFF)

# Fields expected in every trip. Timestamps are ingested as strings and cast later.
CORE_TYPES = {
    "vendor_id": "bigint",
    PICKUP: "string",
    DROPOFF: "string",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "pickup_zone": "bigint",
    "dropoff_zone": "bigint",
    "payment_type": "string",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
}

# Overrides for schema inference: a single "n/a" would turn a numeric column into a string.
TYPE_HINTS = CORE_TYPES | {
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "meter": "struct",
    "meter.firmware": "string",
    "meter.signal": "bigint",
}

# The natural key of a trip.
TRIP_KEY_COLUMNS = ("vendor_id", PICKUP, DROPOFF, "pickup_zone", "dropoff_zone")


def typed(*names: str) -> dict[str, Column]:
    """Return typed columns for the named core fields, with pickup and dropoff as timestamps."""
    types = CORE_TYPES | dict.fromkeys(TIME_COLUMNS, "timestamp")
    return {
        name: json_values.get_typed_field("record", name, types[name]) for name in names
    }


def parse_trips(lines: DataFrame, *names: str) -> DataFrame:
    """Keep the lines that are JSON objects and add the named core fields as typed columns."""
    return parse_object_lines(lines, names).withColumns(typed(*names)).drop("record")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return all lines with their typed core fields and, if invalid, a rejection `reason`."""
    reason = when(is_blank(), None).when(isnull("record"), "malformed")
    for name, reason_code in (
        (PICKUP, "bad_pickup_time"),
        (DROPOFF, "bad_dropoff_time"),
    ):
        is_present = json_values.get_field("record", name).isNotNull()
        reason = reason.when(is_present & isnull(name), reason_code)
    return (
        parse_json_lines(lines, CORE_TYPES)
        .withColumns(typed(*CORE_TYPES))
        .withColumn("reason", reason)
        .drop("record")
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return the load status of each file. A file with any invalid line is rejected."""
    bad_line_count = count("reason")
    return (
        validate_lines(lines)
        .groupBy("file_path")
        .agg(
            when(bad_line_count == 0, "loaded").otherwise("refused").alias("status"),
            count_if(~is_blank()).alias("line_count"),
            bad_line_count.alias("bad_lines"),
            F.min(when(isnotnull("reason"), col("line_id"))).alias("first_bad_line_id"),
        )
    )


def preview_trips(lines: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first `limit` trips, each with the total `record_count`."""
    columns = (*TIME_COLUMNS, "total_amount")
    objects = parse_object_lines(lines, names=[])
    head = objects.select("line_id", "body").orderBy("line_id").limit(limit)
    record_count = objects.agg(count("*")).scalar()
    return parse_trips(head, *columns).select(
        "line_id", *columns, record_count.alias("record_count")
    )


def compute_landing_lag(
    lines: DataFrame, late_after_seconds: int = clock.DAY
) -> DataFrame:
    """Summarize dropoff-to-landing lag per landing date, for trips with both timestamps valid."""
    lag = clock.seconds_between(DROPOFF, "landed_at")
    return (
        parse_trips(lines, *TIME_COLUMNS)
        .dropna(subset=TIME_COLUMNS)
        .groupBy(clock.utc_date("landed_at").alias("landed_date"))
        .agg(
            count("*").alias("trips"),
            count_if(lag > late_after_seconds).alias("late_trips"),
            count_if(lag < 0).alias("future_trips"),
            avg(lag).alias("mean_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
            count_distinct(clock.utc_date(PICKUP)).alias("pickup_days"),
        )
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """For each file, count trips duplicated from earlier files and find their most common origin.

    Lines are compared by SHA-256 hash to avoid shuffling their text. Each line is joined only to
    the first file that contained it, rather than to every such file.
    """
    trips = parse_object_lines(lines, [PICKUP]).filter(
        json_values.get_field("record", PICKUP).isNotNull()
    )
    trip_hashes = materialize(
        trips.select("file_path", unhex(sha2("body", 256)).alias("trip")).distinct()
    )
    origins = (
        lookup(
            trip_hashes,
            materialize(get_file_arrivals(lines)),
            ["file_path"],
            spread_by=["trip"],
        )
        .groupBy("trip")
        .agg(F.min("arrival").alias("origin"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    earlier_origin = when(col("origin.file_path") != col("file_path"), col("origin"))
    is_duplicate = isnotnull("origin")
    trip_count = F.sum("count")
    duplicate_count = F.sum(when(is_duplicate, col("count")).otherwise(0))
    status = when(duplicate_count == 0, "new").when(
        duplicate_count == trip_count, "resent"
    )
    origin_sort_key = when(is_duplicate, struct(-col("count"), "origin"))
    return (
        lookup(trip_hashes, materialize(origins), ["trip"], spread_by=["file_path"])
        .groupBy("file_path", earlier_origin.alias("origin"))
        .count()
        .groupBy("file_path")
        .agg(
            trip_count.alias("trips"),
            duplicate_count.alias("seen_before"),
            status.otherwise("overlapping").alias("status"),
            min_by("origin.file_path", origin_sort_key).alias("origin_file"),
        )
    )


def build_trip_versions(validated_lines: DataFrame) -> DataFrame:
    """Convert each validated line to a trip version, as input for `latest_versions`."""
    return validated_lines.select(
        "line_id",
        "landed_at",
        *CORE_TYPES,
        clock.utc_date(PICKUP).alias("pickup_date"),
        col("landed_at").alias("first_landed_at"),
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the most recently landed version of each trip, with the trip's first landing time."""
    keys = [*TRIP_KEY_COLUMNS, "pickup_date"]
    value_columns = [
        name for name in versions.columns if name not in (*keys, "first_landed_at")
    ]
    return (
        versions.groupBy(*keys)
        .agg(
            max_by(struct(*value_columns), struct("landed_at", "line_id")).alias(
                "latest"
            ),
            F.min("first_landed_at").alias("first_landed_at"),
        )
        .select(*keys, "latest.*", "first_landed_at")
    )
