"""Run failure prediction from the first batches of a run."""

import math
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, expr, lit, when

from streamgauge.functions.conversions import finite_or_null
from streamgauge.operators import batches, runs
from streamgauge.storage.history import VersionHistory

EARLY_BATCHES = 3

# Features aggregated over a run's early batches. Load (input rate / processing rate) is capped
# and log-transformed so that a single extreme rate can't distort the fit.
FEATURES = {
    "log_load": "log1p(least(coalesce(avg(load), 0), 1000))",
    "load_unknown": "double(count(load) = 0)",
    "log_rows": "log1p(greatest(avg(num_input_rows), 0))",
    "log_duration": "log1p(greatest(avg(batch_duration), 0))",
    "early_batches": "double(count(*))",
}


def label_runs(
    run_starts: DataFrame, progress: DataFrame, run_ends: DataFrame
) -> DataFrame:
    """Return the features, `seen_at` and `failed` label for each fully recorded run.

    Schema change stops are expected and don't count as failures.
    """
    labels = runs.get_run_outcomes(run_ends).selectExpr(
        "run_id", "seen_at", "status = 'failed' as failed"
    )
    return (
        extract_early_features(progress)
        .join(labels, "run_id")
        .join(run_starts.select("run_id").distinct(), "run_id")
    )


def extract_early_features(progress: DataFrame) -> DataFrame:
    """Compute each run's features using only its first `EARLY_BATCHES` batches."""
    input_rate = col("input_rows_per_second")
    processing_rate = col("processed_rows_per_second")
    load = when(
        (finite_or_null(input_rate) > 0) & (finite_or_null(processing_rate) > 0),
        input_rate / processing_rate,
    )
    # Spark also applies the row number limit before the shuffle, so long runs cause no skew.
    row_number = F.row_number().over(Window.partitionBy("run_id").orderBy("batch_id"))
    return (
        batches.deduplicate(
            progress, "num_input_rows", "batch_duration", load.alias("load")
        )
        .withColumn("number", row_number)
        .filter(col("number") <= EARLY_BATCHES)
        .groupBy("run_id")
        .agg(*(expr(definition).alias(name) for name, definition in FEATURES.items()))
    )


@dataclass(frozen=True)
class FailureModel:
    """A logistic regression stored as plain coefficients so that scoring is a column expression."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, labelled_runs: DataFrame) -> "FailureModel":
        """Train on `label_runs` output. Use the smoothed failure rate if a class is missing."""
        num_failed, num_not_failed = labelled_runs.agg(
            count_if("failed"), count_if(~col("failed"))
        ).first()
        if not num_failed or not num_not_failed:
            return cls(math.log((num_failed + 1) / (num_not_failed + 1)), {})
        training_data = labelled_runs.select(
            col("failed").cast("double").alias("label"),
            array_to_vector(array(*FEATURES)).alias("features"),
        )
        model = LogisticRegression(
            regParam=1 / (num_failed + num_not_failed), tol=1e-7
        ).fit(training_data)
        # Round for reproducibility: the last digits depend on task completion order.
        weights = (round(float(weight), 6) for weight in model.coefficients)
        return cls(round(model.intercept, 6), dict(zip(FEATURES, weights, strict=True)))

    @classmethod
    def load(cls, history: VersionHistory) -> "FailureModel":
        """Load the latest model version."""
        return cls(**history.read(history.latest_version()))

    def save(self, history: VersionHistory) -> None:
        """Store the model as the next version."""
        history.publish(history.latest_version() + 1, asdict(self))

    def risk(self) -> Column:
        """Return the failure probability for each row of `extract_early_features` output."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))
