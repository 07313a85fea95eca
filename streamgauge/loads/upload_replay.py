"""Load uploads into custom tables and backfill them when their collection rules change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, unix_micros

from streamgauge.functions.clock import utc_date
from streamgauge.functions.conventions import exact_column
from streamgauge.loads.custom_tables import (
    LINEAGE_COLUMNS,
    RuleColumn,
    conform_to_rule,
    partition_elements_by_stream,
    read_rules,
)
from streamgauge.operators import uploads as metric_uploads
from streamgauge.operators.joins import lookup, union_by_name
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.sources.tables import create_local_dataframe
from streamgauge.storage.versioned import VersionedTable

_FILL_SCHEMA = "stream_name string, column_name string, rows bigint, filled bigint"


class UploadTables:
    """Manage a store's rule-defined custom tables and a quarantine table for rejected uploads."""

    def __init__(self, store: TelemetryStore, rules: DataFrame):
        self.store = store
        self.quarantine = VersionedTable(
            store.root / "refused_uploads", utc_date("sent_at")
        )
        self._rules = rules
        self._by_stream = read_rules(rules)

    def load(self, uploads: DataFrame) -> None:
        """Load new uploads using the columns that were in effect when each was sent.

        Uploads that are malformed or have no columns in effect are quarantined with their bodies.
        """
        receipts = metric_uploads.build_receipts(uploads, self._rules)
        rejected = receipts.filter("status in ('unknown_stream', 'malformed')")
        self.quarantine.append(rejected.select(*uploads.columns))
        elements = partition_elements_by_stream(uploads, list(self._by_stream))
        for stream_no, (stream_name, rule) in enumerate(self._by_stream.items()):
            is_rule_active = unix_micros("sent_at") >= min(
                column.in_force_from for column in rule
            )
            accepted = elements.filter((col("stream_no") == stream_no) & is_rule_active)
            self.store.upload(stream_name, conform_to_rule(accepted, rule), "sent_at")

    def replay(self, archive: DataFrame) -> None:
        """Reprocess quarantined uploads and backfill stored rows using each stream's full rule.

        `archive` contains previously loaded uploads with their bodies. Only those sent before their
        rule's last edit are reparsed, and only their date partitions are rewritten. Replay is
        idempotent: rows are merged by upload and row number, and the quarantine is updated last.
        """
        latest_edits = self._rules.groupBy("stream_name").agg(
            F.max("declared_at").alias("edited_at")
        )
        archive_with_edits = lookup(
            archive, latest_edits, ["stream_name"], ["upload_id"], "inner"
        )
        rejected = self.quarantine.read()
        to_replay = (
            archive_with_edits.filter("sent_at < edited_at")
            .select(rejected.columns)
            .union(rejected)
        )
        elements = partition_elements_by_stream(to_replay, list(self._by_stream))
        for stream_no, (stream_name, rule) in enumerate(self._by_stream.items()):
            full_rule = [RuleColumn(column.name, column.type) for column in rule]
            rows = conform_to_rule(
                elements.filter(col("stream_no") == stream_no), full_rule
            )
            self.store.merge(stream_name, rows, "sent_at", _merge_row_versions)
        has_rule = col("stream_name").isin(*self._by_stream)
        replayed = metric_uploads.parse_uploads(rejected.filter(has_rule)).filter(
            "elements is not null"
        )
        self.quarantine.rewrite(
            lambda label: True,
            lambda current: (
                rejected
                if current is None
                else current.join(replayed, "upload_id", "anti")
            ),
        )

    def fill(self) -> DataFrame:
        """Return the current total (`rows`) and non-null (`filled`) counts per declared column."""
        stream_stats = map(self._fill_of, self._by_stream)
        return union_by_name(
            create_local_dataframe(self.store.root.spark, [], _FILL_SCHEMA),
            *stream_stats
        )

    def _fill_of(self, stream_name: str) -> DataFrame:
        table = self.store.custom_table(stream_name)
        non_null_counts = (
            struct(lit(column.name), count(exact_column(name)))
            for column, name in zip(
                self._by_stream[stream_name], table.columns, strict=False
            )
        )
        totals = table.agg(
            count("*").alias("rows"), array(*non_null_counts).alias("columns")
        )
        column_stats = totals.select(
            "rows", inline("columns").alias("column_name", "filled")
        )
        return column_stats.withColumn("stream_name", lit(stream_name))


def _merge_row_versions(rows: DataFrame) -> DataFrame:
    """Merge each row's versions. They share a source element, so non-null values never conflict."""
    agg_exprs = (
        F.max(exact_column(name)).alias(name)
        for name in rows.columns
        if name not in LINEAGE_COLUMNS
    )
    return (
        rows.groupBy(*LINEAGE_COLUMNS)
        .agg(*agg_exprs)
        .select(*map(exact_column, rows.columns))
    )
