"""Jobs that replay `trip_lines` or `rate_ticks` through real streaming queries."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    lit,
    percentile_approx,
    row_number,
    when,
)

from streamgauge.functions import clock
from streamgauge.functions.conventions import typed_dimensions
from streamgauge.operators import batches, records, trips
from streamgauge.operators.joins import union_by_name
from streamgauge.operators.json_lines import is_malformed, parse_json_lines
from streamgauge.operators.logs import TRACES
from streamgauge.operators.sketches import PERCENTILE_ACCURACY, SKETCH_BITS
from streamgauge.plans.periods import SECOND_WEEK, TRIP_CUTOFFS, WEEKLY_CUTOFFS
from streamgauge.sinks import catalog
from streamgauge.sinks.job_log import job_logger
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.sources.replay import (
    LineReplay,
    Replay,
    delivery_number,
    restore_lines,
)
from streamgauge.sources.tables import create_local_dataframe, read_table
from streamgauge.storage.workspace import new_folder
from streamgauge.streaming import monitored_ingest
from streamgauge.streaming.export import (
    STATUS_SCHEMA,
    await_batches,
    export_periodically,
)
from streamgauge.streaming.ingest import (
    MALFORMED_LINE,
    IngestLocations,
    JsonIngest,
    malformed_line_error,
)
from streamgauge.streaming.monitor import QueryMonitor
from streamgauge.streaming.observed_stream import monitor_stream

# The order in which a monitored ingest emits its events.
INGEST_EVENTS = [
    "batch_loaded",
    "started",
    "progress",
    "terminated",
    "stream_succeeded",
    "audit",
]


@dataclass(frozen=True)
class _ReplayedIngest:
    """A trip ingest in new directories, with the archived lines to replay into it."""

    lines: DataFrame
    replay: LineReplay
    ingest: JsonIngest
    monitor: QueryMonitor
    store: TelemetryStore


def monitored_ingest_job(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = WEEKLY_CUTOFFS
) -> DataFrame:
    """Run the batch load, monitored stream and audit upload, and return their telemetry.

    This is the main job. The batch load infers the schema, the stream appends one micro-batch per
    delivery, and the audit row is written to the custom metrics table. Returns one row per stored
    record, numbered in event order, with the row count that the record reports.
    """
    work_dir = new_folder(spark, "monitored-ingest")
    lines_df = read_table(spark, data_dir, "trip_lines")
    replay = LineReplay(
        lines_df, delivery_number("landed_at", cutoffs), work_dir / "input"
    )
    store = TelemetryStore(work_dir / "telemetry")
    monitored_ingest.run_monitored_ingest(
        replay.source,
        IngestLocations.under(work_dir),
        store,
        batch_source=restore_lines(lines_df, work_dir / "all-lines"),
        feed=replay.deliver_next,
    )
    traces_df = store.records(TRACES).select(
        *typed_dimensions(event="string", batch_id="bigint", row_count="bigint"),
        "destination",
        "message",
    )
    audit_df = monitored_ingest.read_audit_rows(store).select(
        lit("audit").alias("event"),
        lit(records.AUDIT_STREAM).alias("destination"),
        col("TotalInputRowsCount").alias("row_count"),
        format_string("%s [%s] audited", "JobName", "JobId").alias("message"),
    )
    # An unpartitioned window is safe: a run emits only a few records plus one per micro-batch.
    event_window = Window.orderBy(
        array_position(lit(INGEST_EVENTS), col("event")), "batch_id"
    )
    return (
        union_by_name(traces_df, audit_df)
        .filter(col("event").isin(INGEST_EVENTS))
        .withColumn("seq", row_number().over(event_window))
        .select("seq", "event", "destination", "row_count", "message")
    )


def trip_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest all landed lines into the user's result table, exactly once.

    Starts with a new table, checkpoint and schema, and stops when all input is processed. The table
    stores all fields of every line that is a JSON object; the result selects a subset. The two
    timestamp columns are kept as raw strings.
    """
    with _replay_ingest(spark, data_dir, lit(1)) as job:
        job.replay.deliver_next()
        monitored_ingest.ingest_as_result_table(job.ingest, job.monitor)
    output_columns = _stored_columns(
        job.ingest, *trips.TIME_COLUMNS, "pickup_zone", "total_amount"
    )
    return job.ingest.table().select("line_id", "file_path", *output_columns)


def trip_stream_schema_evolution(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = TRIP_CUTOFFS
) -> DataFrame:
    """Ingest with schema evolution, without dropping or duplicating rows.

    The initial schema is inferred from the first delivery only. Each unknown field stops the
    stream, which saves the evolved schema and replays the batch. Returns one row per ingested line,
    with its delivery and the fields that producers added over time.
    """
    delivery = delivery_number("landed_at", cutoffs)
    with _replay_ingest(spark, data_dir, delivery) as job:
        job.replay.deliver_next()
        job.ingest.run(job.monitor, feed=job.replay.deliver_next)
    new_fields = (
        "congestion_surcharge",
        "airport_fee",
        "meter.firmware",
        "meter.signal",
    )
    return job.ingest.table().select(
        "line_id",
        delivery.alias("delivery"),
        *_stored_columns(job.ingest, "total_amount", *new_fields),
    )


def trip_stream_resume(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_WEEK
) -> DataFrame:
    """Report the table state after a successful run, a crash, a restart and a run with no input.

    Exercises checkpoint recovery by injecting a failure at the last line of the second run, when
    most of its batch is written but nothing is committed. Only runs that commit write an audit row.
    """
    with _replay_ingest(spark, data_dir, delivery_number("landed_at", [cutoff])) as job:
        second_delivery_df = job.lines.filter(col("landed_at") >= cutoff)
        is_last_line = (
            col("line_id") == second_delivery_df.agg(F.max("line_id")).first()[0]
        )
        failing_ingest = replace(
            job.ingest, fatal_error=when(is_last_line, "recovery drill")
        )
        table_name = catalog.get_user_table_name(spark)
        snapshots = []
        for run_no, ingest in enumerate(
            [job.ingest, failing_ingest, job.ingest, job.ingest], start=1
        ):
            if run_no in job.replay.pending:
                job.replay.deliver_next()
            monitor = QueryMonitor(job.monitor.folder / f"run-{run_no}")
            with _suppress_stream_failure("recovery drill"):
                ingest.run(monitor)
                monitored_ingest.upload_audit(
                    monitor, job.store, ingest.logger, table_name
                )
            snapshot_df = ingest.table().select("line_id", "file_path")
            snapshots.append(snapshot_df.withColumn("run_no", lit(run_no)))

    run_numbers_df = spark.range(1, len(snapshots) + 1).selectExpr("int(id) as run_no")
    row_count = count("line_id")
    previous_row_count = lag(row_count, default=0).over(Window.orderBy("run_no"))
    return (
        union_by_name(run_numbers_df, *snapshots)
        .groupBy("run_no")
        .agg(
            (row_count - previous_row_count).alias("rows_added"),
            row_count.alias("table_rows"),
            count_distinct("line_id").alias("distinct_lines"),
            count_distinct("file_path").alias("files"),
        )
    )


def trip_stream_fatal_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest strictly, day by day, up to the first malformed line, and show what was kept.

    The failing day commits nothing and isn't retried. The result has one row per landing day:
    whether it is committed, failed or still pending, its lines, and its rows in the table.
    """
    day = clock.time_bucket_index("landed_at", clock.DAY)
    with _replay_ingest(spark, data_dir, day) as job, _suppress_stream_failure(
        MALFORMED_LINE
    ):
        job.replay.deliver_next()
        strict_ingest = replace(job.ingest, fatal_error=malformed_line_error())
        strict_ingest.run(job.monitor, feed=job.replay.deliver_next)

    committed_days = job.replay.delivered[: job.monitor.batches]
    status = (
        when(col("day").isin(committed_days), "committed")
        .when(col("day").isin(job.replay.delivered), "failed")
        .otherwise("pending")
    )
    parsed_df = parse_json_lines(job.lines, names=[])
    landed_df = parsed_df.select("landed_at", is_malformed().alias("malformed"))
    return (
        union_by_name(landed_df, job.ingest.table().select("landed_at", "line_id"))
        .groupBy(day.alias("day"), clock.utc_date("landed_at").alias("landed_date"))
        .agg(
            count("malformed").alias("line_count"),
            count_if("malformed").alias("malformed_lines"),
            count("line_id").alias("table_rows"),
        )
        .withColumn("status", status)
        .select("landed_date", "status", "line_count", "malformed_lines", "table_rows")
    )


def trip_stream_audit_upload(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = WEEKLY_CUTOFFS
) -> DataFrame:
    """Run the ingest and append an audit row built from its progress to the custom table.

    Returns that row: the last batch's input row count and rate, the run's total input rows, the
    source, the sink and the query identifiers. The result is empty if no batch ran.
    """
    with _replay_ingest(spark, data_dir, delivery_number("landed_at", cutoffs)) as job:
        job.replay.deliver_next()
        job.ingest.run(job.monitor, feed=job.replay.deliver_next)
        table_name = catalog.get_user_table_name(spark)
        monitored_ingest.upload_audit(
            job.monitor, job.store, job.ingest.logger, table_name
        )
    return monitored_ingest.read_audit_rows(job.store)


def live_ingest_telemetry(
    spark: SparkSession,
    data_dir: str,
    table_format: str = "orc",
    cutoffs: Sequence[datetime] = TRIP_CUTOFFS,
) -> DataFrame:
    """Ingest into a table of the given format and snapshot its telemetry while the query runs.

    After each delivery commits, an independent reader that shares only directories with the job
    reads the table and the log store. Returns one row per delivery, with the table row count, the
    progress and error records, and the latest batch's report.
    """
    snapshots = []
    with _replay_ingest(spark, data_dir, delivery_number("landed_at", cutoffs)) as job:
        ingest = replace(job.ingest, table_format=table_format)
        reader = TelemetryStore(job.store.root)

        def snapshot_and_deliver_next() -> bool:
            if delivered := job.replay.delivered:
                status = await_batches(reader, len(delivered))
                snapshots.append(
                    dict(
                        status,
                        delivery=delivered[-1],
                        table_rows=ingest.table().count(),
                    )
                )
            return job.replay.deliver_next()

        job.replay.deliver_next()
        with export_periodically(job.monitor.spool, job.store, seconds=0.2):
            ingest.run(job.monitor, feed=snapshot_and_deliver_next)
    schema = f"delivery int, table_format string, table_rows bigint, {STATUS_SCHEMA}"
    return create_local_dataframe(spark, snapshots, schema).withColumn(
        "table_format", lit(table_format)
    )


def observed_approx_metrics(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = WEEKLY_CUTOFFS
) -> DataFrame:
    """Report the approximate distinct zone count and p95 fare for each ingest batch.

    Uses sketches because exact distinct counts and percentiles require a shuffle, which observed
    metrics don't support. Returns one row per micro-batch that contained trips.
    """
    zone, amount = trips.typed("pickup_zone", "total_amount").values()
    metric_exprs = {
        "distinct_zones": hll_sketch_estimate(hll_sketch_agg(zone, SKETCH_BITS)),
        "p95_amount": percentile_approx(amount, 0.95, PERCENTILE_ACCURACY),
        "batch_no": F.max(delivery_number("landed_at", cutoffs)),
    }
    with _replay_ingest(spark, data_dir, delivery_number("landed_at", cutoffs)) as job:
        job.replay.deliver_next()
        replace(job.ingest, metric=metric_exprs).run(
            job.monitor, feed=job.replay.deliver_next
        )
    progress_df = job.monitor.events().query_progress
    return (
        progress_df.select(batches.metric().alias("reported"))
        .selectExpr(
            "int(reported.batch_no) as batch_no",
            "bigint(reported.cnt) as cnt",
            "bigint(reported.distinct_zones) as distinct_zones",
            "double(reported.p95_amount) as p95_amount",
        )
        .filter("cnt > 0")
    )


def observed_rate_stream(
    spark: SparkSession, data_dir: str, sink: str = "noop"
) -> DataFrame:
    """Log and return the row count and mean of each micro-batch of a rate stream.

    Ticks are replayed with one micro-batch per `batch_no` and written to `sink` unchanged. The
    result is read back from traces and includes each log message and its query's name and id.
    """
    traces_df = _run_monitored_ticks(spark, data_dir, sink, summarize=False)
    return traces_df.filter("dimensions.event = 'progress'").select(
        "batch_no",
        col("dimensions.row_count").cast("bigint").alias("cnt"),
        *typed_dimensions(avg_value="double", query_name="string", query_id="string"),
        "message",
    )


def observed_run_summary(
    spark: SparkSession, data_dir: str, sink: str = "noop"
) -> DataFrame:
    """Log and return a run summary when a rate stream terminates.

    Totals are aggregated from the stream's per-batch metrics. `overall_avg_value` is the unweighted
    mean of the batch means, and `weighted_avg_value` weights them by row count.
    """
    traces_df = _run_monitored_ticks(spark, data_dir, sink, summarize=True)
    return traces_df.filter("dimensions.event = 'run_summary'").select(
        *typed_dimensions(
            query_name="string",
            query_id="string",
            total_rows="bigint",
            num_batches="bigint",
            overall_avg_value="double",
            weighted_avg_value="double",
            total_time_taken="double",
        )
    )


@contextmanager
def _replay_ingest(
    spark: SparkSession, data_dir: str, delivery: Column
) -> Iterator[_ReplayedIngest]:
    work_dir = new_folder(spark, "stream-ingest")
    lines_df = read_table(spark, data_dir, "trip_lines")
    replay = LineReplay(lines_df, delivery, work_dir / "input")
    store = TelemetryStore(work_dir / "telemetry")
    with job_logger(store, monitored_ingest.JOB_NAME) as logger:
        ingest = monitored_ingest.trip_ingest(
            replay.source, IngestLocations.under(work_dir), logger
        )
        yield _ReplayedIngest(
            lines_df, replay, ingest, QueryMonitor(work_dir / "events"), store
        )


@contextmanager
def _suppress_stream_failure(message: str) -> Iterator[None]:
    """Suppress a `StreamingQueryException` containing `message`; let other errors propagate."""
    try:
        yield
    except StreamingQueryException as error:
        if message not in str(error):
            raise


def _stored_columns(ingest: JsonIngest, *field_paths: str) -> list[Column]:
    schema = ingest.schema()
    return [
        schema.stored_value(path, trips.TYPE_HINTS[path]).alias(path.replace(".", "_"))
        for path in field_paths
    ]


def _run_monitored_ticks(
    spark: SparkSession, data_dir: str, sink: str, summarize: bool
) -> DataFrame:
    """Run a monitored stream over the ticks and return its traces, each with its `batch_no`."""
    work_dir = new_folder(spark, "observed-ticks")
    replay = Replay(
        read_table(spark, data_dir, "rate_ticks"), col("batch_no"), work_dir / "input"
    )
    store = TelemetryStore(work_dir / "telemetry")
    monitor_stream(
        replay.stream(), store, sink=sink, feed=replay.deliver_next, summarize=summarize
    )
    batch_numbers = lit(replay.delivered).cast("array<int>")
    return store.records(TRACES).withColumn(
        "batch_no", batch_numbers[col("dimensions.batch_id").cast("int")]
    )
