"""Load the platform's own telemetry files: counter dumps and event logs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, when

from streamgauge.functions.clock import utc_date
from streamgauge.operators import counters, event_logs
from streamgauge.operators.json_lines import is_malformed, parse_json_lines
from streamgauge.sinks.parquet import append_table
from streamgauge.storage.files import Location
from streamgauge.storage.workspace import materialize


def load_counter_dumps(
    files: DataFrame, table: Location, quarantine: Location
) -> DataFrame:
    """Append records from whole dump files to a table partitioned by `event_date`, and return it.

    Files that can't be parsed are quarantined with their full body and path.
    """
    malformed_body = when(isnull("records"), col("body"))
    dumps = materialize(counters.parse_dumps(files).withColumn("body", malformed_body))
    append_table(
        dumps.filter("records is null").select("file_id", "file_path", "body"),
        quarantine,
    )
    records_df = counters.explode_dump_records(dumps).withColumn(
        "event_date", utc_date("event_time")
    )
    return append_table(records_df, table, "event_date")


def load_event_logs(
    lines: DataFrame,
    table: Location,
    logger: logging.Logger,
    add_up_sources: bool = False,
) -> DataFrame:
    """Append lifecycle events from event-log lines to a table partitioned by `kind`, and return it.

    Malformed lines don't fail the load; their count is logged.
    """
    events = event_logs.parse_lifecycle_events(lines, add_up_sources)
    table_df = append_table(events, table, "kind")
    metrics = (
        count("*").alias("lines"),
        count_if(is_malformed()).alias("malformed_lines"),
    )
    counts = parse_json_lines(lines, names=[]).agg(*metrics).first().asDict()
    logger.info(
        "%(lines)d lines read, %(malformed_lines)d malformed", counts, extra=counts
    )
    return table_df


def load_progress(lines: DataFrame, table: Location, quarantine: Location) -> DataFrame:
    """Append progress events from event-log lines to a progress table, and return it.

    Events missing an id, timestamp, duration or row count are quarantined with the reason.
    """
    events = materialize(event_logs.validate_progress_events(lines))
    append_table(events.filter("lacking != ''"), quarantine)
    return append_table(events.filter("lacking = ''").drop("line_id", "lacking"), table)
