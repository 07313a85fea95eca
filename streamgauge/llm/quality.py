"""Document quality scoring based on line-level quality.

A conditional random field labels each line good or bad from its own and its neighbours' surface
features. A document's score is derived from its expected length-weighted fraction of good lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size

from streamgauge.llm.arrays import lengths_to_offsets, to_list_array
from streamgauge.llm.crf import ChainModel
from streamgauge.llm.fitting import fit_logistic, sigmoid
from streamgauge.llm.line_features import BASE_FEATURES, Lines
from streamgauge.llm.steps import store
from streamgauge.llm.tables import sample_labelled_documents
from streamgauge.llm.tasks import map_texts, repartition_if_few_files

# Prior before training: a line is good unless it has high values for these features.
_PRIOR_LOG_ODDS = 5.0
_PRIOR_WEIGHTS = dict(
    capitals=-6, exclamations=-6, symbols=-12, lone_marks=-6, stutters=-12
)


@dataclass(frozen=True)
class QualityModel:
    """A line-level CRF, with the intercept and slope that calibrate `good_share` into a score."""

    lines: ChainModel
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 10_000,
        max_lines: int = 200_000,
    ) -> "QualityModel":
        """Fit to `labels.quality` on at most `max_rows` whole documents and `max_lines` total lines.

        Labels are document-level, and even bad documents contain good lines. A logistic regression
        therefore first learns which lines are typical of each class, then pseudo-labels the lines
        of bad documents. Without labels, the model falls back to its prior.
        """
        sample = sample_labelled_documents(docs, labels, "quality", max_rows)
        lines, doc_labels = _collect_training_lines(sample, max_lines)
        features = lines.features()
        weak_labels = np.repeat(doc_labels, np.diff(lines.bounds))
        prior = np.array(
            [_PRIOR_LOG_ODDS, *(_PRIOR_WEIGHTS.get(name, 0) for name in BASE_FEATURES)]
        )
        base_features = features[:, : len(prior)]
        coefficients = fit_logistic(
            base_features, weak_labels, prior, np.minimum(lines.lengths / 200, 1)
        )
        line_labels = np.maximum(weak_labels, base_features @ coefficients > 0).astype(
            float
        )
        initial_model = ChainModel(
            np.pad(prior, (0, 2 * len(BASE_FEATURES))), coupling=1.0
        )
        model = initial_model.fitted(features, lines.bounds, line_labels)
        good_fractions = lines.mean_by_length(model.marginals(features, lines.bounds))
        return cls(
            model,
            fit_logistic(
                _proportion_features(good_fractions), doc_labels, np.array([0.0, 1.0])
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `score` from 0 to 1 and `good_share` (fraction of good bytes).

        `line_scores` holds the probability that each non-blank line is good. Null or blank texts
        score 0. Rows are scored independently, including those with null or duplicate ids.
        """
        input_df = repartition_if_few_files(
            docs.select(col("doc_id").cast("bigint"), "text"), "doc_id"
        )
        schema = (
            "doc_id bigint, score double, good_share double, line_scores array<double>"
        )
        return map_texts(input_df, self._score_batch, schema)

    def _score_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = Lines.of(batch["text"])
        marginals = self.lines.marginals(lines.features(), lines.bounds)
        good_fractions = lines.mean_by_length(marginals)
        scores = sigmoid(_proportion_features(good_fractions) @ self.calibration)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": np.where(np.diff(lines.bounds) > 0, scores, 0.0),
                "good_share": good_fractions,
                "line_scores": to_list_array(marginals, lines.bounds),
            }
        )


def _proportion_features(proportions: np.ndarray) -> np.ndarray:
    return np.column_stack(
        (np.ones(len(proportions)), np.log((proportions + 0.01) / (1.01 - proportions)))
    )


def _collect_training_lines(
    sample: DataFrame, max_lines: int
) -> tuple[Lines, np.ndarray]:
    """Collect line features and document labels for as many documents as fit in `max_lines`."""
    schema = "doc_id bigint, label int, features array<float>, lengths array<int>"
    features_df = store(map_texts(sample, _extract_batch_features, schema)).rows
    cumulative_lines = F.sum(size("lengths")).over(
        Window.orderBy(size("lengths"), "doc_id")
    )
    selected_docs = features_df.select(
        "doc_id", cumulative_lines.alias("lines")
    ).filter(col("lines") <= max_lines)
    table = (
        features_df.join(broadcast(selected_docs), "doc_id", "semi")
        .toArrow()
        .sort_by("doc_id")
    )
    features, lengths = (
        table[name].combine_chunks() for name in ("features", "lengths")
    )
    lines = Lines(
        features.flatten().to_numpy().reshape(-1, len(BASE_FEATURES)),
        lengths.flatten().to_numpy(),
        lengths_to_offsets(lengths.value_lengths().to_numpy()),
    )
    return lines, table["label"].to_numpy()


def _extract_batch_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    lines = Lines.of(batch["text"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "features": to_list_array(
                lines.own_features.ravel(), lines.bounds * len(BASE_FEATURES)
            ),
            "lengths": to_list_array(lines.lengths, lines.bounds),
        }
    )
