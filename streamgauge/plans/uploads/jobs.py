"""Jobs that read `metric_uploads` and `rule_columns`."""

from pyspark.sql import DataFrame, SparkSession

from streamgauge.loads import custom_tables
from streamgauge.loads.upload_replay import UploadTables
from streamgauge.operators import uploads
from streamgauge.operators.records import AUDIT_STREAM
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.sources.tables import read_table, read_tables
from streamgauge.storage.versioned import VersionedTable
from streamgauge.storage.workspace import new_folder


def metric_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append uploaded audit rows to the audit table, using the five columns of its initial rule.

    Returns one row per element of each parseable upload, with retries deduplicated. Mistyped values
    become null, undeclared fields are counted, and unparseable uploads are logged as errors.
    """
    store = TelemetryStore(new_folder(spark, "telemetry"))
    uploads_df = read_table(spark, data_dir, "metric_uploads")
    custom_tables.load_stream(
        uploads_df, AUDIT_STREAM, custom_tables.FIRST_AUDIT_RULE, store
    )
    declared_columns = [column.name for column in custom_tables.FIRST_AUDIT_RULE]
    return store.custom_table(AUDIT_STREAM).select(
        "upload_id", "row_no", *declared_columns, custom_tables.DROPPED_FIELDS
    )


def metric_upload_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each upload with a reason, and quarantine the rejected ones.

    Returns one receipt per upload, with its attempt count. An upload is rejected if its stream had
    no rule yet or its body isn't a JSON array of objects.
    """
    quarantine_folder = new_folder(spark, "refused-uploads")
    return custom_tables.build_upload_receipts(
        *_read_uploads_and_rules(spark, data_dir), quarantine_folder
    )


def metric_rule_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one table per stream using the rule in effect, and report each value's status.

    Returns one row per uploaded element and column declared at upload time. Each value is missing,
    invalid or ok; ok values appear in the output column for their type.
    """
    uploads_df, rules_df = _read_uploads_and_rules(spark, data_dir)
    store = TelemetryStore(new_folder(spark, "telemetry"))
    return uploads.conform_values(
        custom_tables.load_all_streams(uploads_df, rules_df, store), rules_df
    )


def metric_rule_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve each rule to include undeclared uploaded fields, and save it as the current rule.

    Returns one row per column of the evolved rules. Declared columns never change. New columns are
    appended in order of first upload, with the narrowest type that fits all their values.
    """
    evolved_rules_df = uploads.evolve_rules(*_read_uploads_and_rules(spark, data_dir))
    current_rules = VersionedTable(new_folder(spark, "rules"))
    current_rules.overwrite(evolved_rules_df)
    return current_rules.read().drop("declared_at")


def metric_upload_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rejected uploads and backfill new columns in existing rows after rule changes.

    Uploads are first loaded with the rule in effect at upload time, then replayed with the full
    rule. Returns one row per declared column, with table row counts and populated value counts
    before and after the replay.
    """
    uploads_df, rules_df = _read_uploads_and_rules(spark, data_dir)
    tables = UploadTables(TelemetryStore(new_folder(spark, "telemetry")), rules_df)
    tables.load(uploads_df)
    before_df = tables.fill().withColumnsRenamed(
        {"rows": "rows_before", "filled": "filled_before"}
    )
    tables.replay(uploads_df)
    after_df = tables.fill().withColumnsRenamed(
        {"rows": "rows_after", "filled": "filled_after"}
    )
    return before_df.join(after_df, ["stream_name", "column_name"]).select(
        "stream_name",
        "column_name",
        "rows_before",
        "rows_after",
        "filled_before",
        "filled_after",
    )


def metric_rule_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in uploads: undeclared fields, unused columns and type mismatches.

    Returns one row per stream and declared or uploaded field, with how often and when it was
    uploaded and how many of its values don't match the declared type.
    """
    return uploads.build_drift_report(*_read_uploads_and_rules(spark, data_dir))


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile uploaded audit rows against the corresponding query progress records.

    Audit rows are matched to batches by query ID and timestamp. Returns one row per audit row with
    its outcome: row counts match, row counts differ, batch not found, or row unparseable.
    """
    tables = read_tables(spark, data_dir, "metric_uploads", "query_progress")
    return uploads.reconcile_audits(*tables)


def _read_uploads_and_rules(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "metric_uploads", "rule_columns")
