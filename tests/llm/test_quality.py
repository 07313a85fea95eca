"""Tests for CRF inference against brute force and for quality scoring on synthetic text."""

from itertools import product

import numpy as np
import pytest

from streamgauge.llm.crf import ChainModel
from streamgauge.llm.quality import QualityModel
from streamgauge.sources.tables import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents, make_dirty_data
from tests.support.compare import collect_dicts

FEATURES = np.random.default_rng(4).normal(size=(10, 3))
BOUNDS = np.array([0, 0, 1, 6, 6, 10])
LABELS = np.array([1, 0, 0, 1, 1, 0, 1, 1, 1, 0], float)
MODEL = ChainModel(np.array([1.0, -2.0, 0.5]), 0.8)

JUNK_GENERATORS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[:4] for _ in range(9)),
]


def test_marginals_and_likelihood_match_brute_force_enumeration():
    def potential(labels):
        n_agreements = sum(
            labels[i - 1] == labels[i] for i in range(10) if i not in BOUNDS
        )
        return np.exp(FEATURES @ MODEL.weights @ labels + MODEL.coupling * n_agreements)

    labellings = np.array(list(product((0, 1), repeat=10)))
    potentials = np.array(list(map(potential, labellings)))
    assert MODEL.marginals(FEATURES, BOUNDS) == pytest.approx(
        potentials @ labellings / potentials.sum()
    )
    loss, _ = MODEL.loss(FEATURES, BOUNDS, LABELS)
    assert loss == pytest.approx(-np.log(potential(LABELS) / potentials.sum()))


def test_gradient_matches_finite_differences():
    loss, gradient = MODEL.loss(FEATURES, BOUNDS, LABELS)
    perturbed_params = np.append(MODEL.weights, MODEL.coupling) + 1e-6 * np.eye(4)
    models = (ChainModel(params[:-1], params[-1]) for params in perturbed_params)
    losses = [model.loss(FEATURES, BOUNDS, LABELS)[0] for model in models]
    assert gradient == pytest.approx((np.array(losses) - loss) / 1e-6, abs=1e-4)


def generate_page(generator, is_good):
    """Generate a page with a fixed prose header followed by a few lines of prose or junk."""
    format_line = (
        (lambda words: " ".join(words) + ".")
        if is_good
        else generator.choice(JUNK_GENERATORS)
    )
    lines = [
        format_line(generator.words(generator.randint(8, 60)))
        for _ in range(generator.randint(2, 5))
    ]
    return "\n".join(["Welcome to the home of made up words.", *lines])


def make_labels_df(spark, labels):
    rows = [{"doc_id": i, "quality": label} for i, label in enumerate(labels)]
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


def score_texts(model, spark, texts):
    return sorted(
        collect_dicts(model.score(documents(spark, texts))),
        key=lambda row: row["doc_id"],
    )


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(5)
    labels = [int(i % 4 > 0) for i in range(200)]
    docs_df = documents(
        spark, [generate_page(generator, label) for label in labels] + EDGE_CASE_TEXTS
    )
    return QualityModel.fit(
        make_dirty_data(docs_df),
        make_dirty_data(make_labels_df(spark, [*labels, 0, None, 7])),
    )


def test_classifies_unseen_documents(spark, model):
    generator = TextGenerator(6)
    labels = [i % 2 for i in range(100)]
    results = score_texts(
        model, spark, [generate_page(generator, label) for label in labels]
    )
    assert [round(row["score"]) for row in results] == labels
    assert np.mean([row["line_scores"][0] > 0.5 for row in results]) >= 0.9


def test_line_scores_are_weighted_by_length(spark, model):
    generator = TextGenerator(7)
    texts = [
        f"{generator.text(n_good)}.\n\n{JUNK_GENERATORS[0](generator.words(410 - n_good))}"
        for n_good in (10, 400)
    ]
    mostly_junk, mostly_good = score_texts(model, spark, texts)
    assert all(
        list(map(round, row["line_scores"])) == [1, 0]
        for row in (mostly_junk, mostly_good)
    )
    assert mostly_junk["score"] < 0.5 < mostly_good["score"]


def test_every_row_gets_a_score(spark, model):
    docs_df = make_dirty_data(
        documents(spark, [*EDGE_CASE_TEXTS, "a line of the page.\n" * 20_000])
    )
    results = collect_dicts(model.score(docs_df))
    assert len(results) == docs_df.count() and all(
        0 <= row["score"] <= 1 for row in results
    )
    assert {row["score"] for row in results if row["doc_id"] in range(6)} == {0}


def test_model_without_labels_separates_prose_from_junk(spark):
    generator = TextGenerator(8)
    texts = [
        generator.text(40),
        *(make_junk(generator.words(40)) for make_junk in JUNK_GENERATORS),
    ]
    untrained_model = QualityModel.fit(
        documents(spark, texts), make_labels_df(spark, [])
    )
    assert [
        round(row["score"]) for row in score_texts(untrained_model, spark, texts)
    ] == [1, 0, 0, 0]
