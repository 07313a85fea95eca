"""Monitor any stream with a `value` column, reporting per-batch metrics and a run summary."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from streamgauge.operators.records import MEAN_VALUE_TEMPLATES
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.sinks.timer import EXPORT_SECONDS
from streamgauge.sources.rate import DEFAULT_ROWS_PER_SECOND, counting_stream
from streamgauge.storage.workspace import new_folder
from streamgauge.streaming.export import export_periodically
from streamgauge.streaming.monitor import QueryMonitor
from streamgauge.streaming.observe import count_and_mean, observe_metrics

QUERY_NAME = "Rate query"
DEFAULT_SECONDS = 120


def monitor_stream(
    stream_df: DataFrame,
    store: TelemetryStore,
    *,
    name: str = QUERY_NAME,
    sink: str = "console",
    sink_options: dict[str, str] | None = None,
    seconds: float | None = None,
    feed: Callable[[], bool] | None = None,
    summarize: bool = True,
    export_seconds: float = EXPORT_SECONDS,
) -> None:
    """Write the stream to a sink unchanged, logging each batch's row count and mean `value`.

    The query stops after `seconds` if given, otherwise when its input and `feed` are exhausted.
    Telemetry is exported to the store while it runs, with a final flush even if it fails.
    """
    folder = new_folder(stream_df.sparkSession, "watch")
    monitor = QueryMonitor(folder / "events")
    writer = (
        observe_metrics(stream_df, count_and_mean("value"))
        .writeStream.format(sink)
        .queryName(name)
        .option("checkpointLocation", (folder / "checkpoint").path)
        .options(**(sink_options or {}))
    )
    with export_periodically(
        monitor.spool,
        store,
        export_seconds,
        MEAN_VALUE_TEMPLATES,
        payloads=False,
        summaries=summarize,
    ):
        if seconds is None:
            monitor.drain(writer, feed)
        else:
            monitor.run_for(writer, seconds)


def monitor_counting_stream(
    store: TelemetryStore,
    rows_per_second: int = DEFAULT_ROWS_PER_SECOND,
    seconds: float = DEFAULT_SECONDS,
    sink: str = "console",
) -> None:
    """Monitor a rate stream for `seconds` as an end-to-end smoke test of telemetry."""
    stream_df = counting_stream(store.root.spark, rows_per_second)
    monitor_stream(stream_df, store, sink=sink, seconds=seconds)
