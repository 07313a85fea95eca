"""Jobs that read `counter_samples` or `counter_files`."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from streamgauge.loads.agent_files import load_counter_dumps
from streamgauge.loads.totals import counter_hours
from streamgauge.models.counter_seasons import fit_baselines, flag_anomalies
from streamgauge.operators import counters
from streamgauge.plans.backfill import run_backfill
from streamgauge.plans.periods import EXPORT_CUTOFFS, SECOND_WEEK
from streamgauge.sources.replay import split_into_deliveries
from streamgauge.sources.tables import read_table, read_tables
from streamgauge.storage.workspace import materialize, new_folder
from streamgauge.streaming import live_counters


def counter_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested samples and derive an event time for each.

    Returns one row per sample. The event time is `time_generated`, falling back to `sample_time`
    if that can't be parsed; `time_source` records which was used. Non-finite values become null.
    """
    return counters.flatten_samples(_read_samples(spark, data_dir)).distinct()


def counter_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load multi-line JSON dumps of nested records into a flat, typed counter table.

    Returns one row per record. Invalid values become null without affecting other fields.
    Unparseable files are quarantined in full.
    """
    folder = new_folder(spark, "counter-dumps")
    files = read_table(spark, data_dir, "counter_files")
    return load_counter_dumps(files, folder / "counters", folder / "quarantine").drop(
        "event_date"
    )


def counter_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample counters to five-minute intervals for charts, forward-filling short gaps.

    Returns the sample mean per computer, counter and interval. Empty intervals between two
    populated ones are forward-filled for up to an hour and flagged as filled.
    """
    return counters.resample_with_forward_fill(_read_samples(spark, data_dir))


def batch_host_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each micro-batch to its host's latest CPU reading, to relate latency to load.

    Returns one row per batch. A reading matches if it is at most fifteen minutes older than the
    batch's start. Batches without a matching reading are kept.
    """
    tables = read_tables(
        spark, data_dir, "query_progress", "app_sessions", "counter_samples"
    )
    return counters.join_latest_cpu_reading(*tables)


def counter_hourly_merge(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = EXPORT_CUTOFFS
) -> DataFrame:
    """Maintain an hourly rollup, merging late samples into hours that were already written.

    Returns one row per computer, counter and hour, with count, minimum, maximum and mean, and the
    first and last delivery that contributed to it. Samples are deduplicated across deliveries.
    """
    rollup = counter_hours(new_folder(spark, "counter-hours"))
    valid_samples = counters.filter_valid_samples(
        _read_samples(spark, data_dir), "exported_at"
    )
    for number, delivery in enumerate(
        split_into_deliveries(valid_samples, "exported_at", cutoffs), start=1
    ):
        rollup.apply(delivery.withColumn("delivery", lit(number)))
    hourly = rollup.table.read().withColumn(
        "value_sum", col("value_sum") / col("samples")
    )
    return hourly.withColumnRenamed("value_sum", "avg_value")


def counter_seasonal_anomalies(
    spark: SparkSession, data_dir: str, train_before: datetime = SECOND_WEEK
) -> DataFrame:
    """Fit an hour-of-day baseline for each counter and flag anomalies in later samples.

    Returns one row per sample at or after `train_before`. A sample is an anomaly if it is more than
    three standard deviations from the baseline mean, which requires at least ten training samples.
    """
    valid_samples = counters.filter_valid_samples(
        _read_samples(spark, data_dir)
    ).distinct()
    is_training = col("event_time") < train_before
    baselines = materialize(fit_baselines(valid_samples.filter(is_training)))
    return flag_anomalies(valid_samples.filter(~is_training), baselines)


def stream_counter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire and resolve CPU alerts from the counter stream, using hysteresis to prevent flapping.

    An alert fires at 90 percent and resolves at 70. Returns one row per alert, with its timestamps,
    sample count and peak value. Samples are evaluated in event-time order.
    """
    return run_backfill(spark, data_dir, live_counters.CpuAlerts, counter_samples=["*"])


def stream_computer_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat samples as heartbeats and report gaps longer than fifteen minutes.

    Returns one row per gap. An open gap extends to the latest heartbeat across all computers.
    A late-arriving sample can split or retract a gap.
    """
    return run_backfill(
        spark, data_dir, live_counters.HeartbeatGaps, counter_samples=["*"]
    )


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_samples")
