"""Tests for toxic term detection, including misspellings. All insults are synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamgauge.llm.lexicon import LexiconAutomaton, allowed_edits
from streamgauge.llm.toxicity import ToxicityModel
from streamgauge.sources.tables import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents, make_dirty_data
from tests.llm.plain import edit_distances
from tests.support.compare import collect_dicts


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    terms=st.lists(st.text("abé", min_size=1, max_size=11), max_size=5, unique=True),
    changes=st.lists(
        st.tuples(st.integers(0, 11), st.integers(0, 2), st.text("ab🐢", max_size=2))
    ),
)
def test_automaton_finds_nearest_term_by_edit_distance(terms, changes):
    words = [
        term[:pos] + inserted + term[pos + n_deleted :]
        for term in terms
        for pos, n_deleted, inserted in changes
    ]
    for word, term_id, edits in zip(
        words, *LexiconAutomaton(terms).match(words), strict=True
    ):
        distances = [
            (edit_distances(term, word)[-1], i) for i, term in enumerate(terms)
        ]
        candidates = [
            pair for pair in distances if pair[0] <= allowed_edits(terms[pair[1]])
        ]
        assert (edits, term_id) == min(candidates, default=(0, -1))


def test_automaton_matches_wildcard_suffixes_and_leetspeak():
    words = ["grolx", "grol" + "x" * 99, "grol", "gralx", "1d10t", "1d10ts", "2d2ot"]
    term_ids, edits = LexiconAutomaton(["grol*", "idiot"]).match(words)
    assert (term_ids.tolist(), edits.tolist()) == (
        [0, 0, -1, -1, 1, 1, -1],
        [0, 0, 0, 0, 0, 1, 0],
    )


def generate_comment(generator, insults):
    words = generator.words(generator.randint(20, 200)) + insults
    return " ".join(generator.sample(words, len(words)))


def generate_insults(generator):
    return [
        generator.choice(["snarfwit", "grol" + generator.word()])
        for _ in range(generator.randint(2, 4))
    ]


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(9)
    labels = [int(i % 6 == 0) for i in range(300)]
    texts = [
        generate_comment(
            generator, generate_insults(generator) if is_toxic else ["crash"]
        )
        for is_toxic in labels
    ]
    rows = [
        {"doc_id": i, "toxic": label} for i, label in enumerate([*labels, 1, None, 0])
    ]
    return ToxicityModel.fit(
        make_dirty_data(documents(spark, texts + EDGE_CASE_TEXTS)),
        make_dirty_data(
            create_local_dataframe(spark, rows, "doc_id bigint, toxic int")
        ),
    )


def predict_labels(model, spark, texts):
    results = sorted(
        collect_dicts(model.score(documents(spark, texts))),
        key=lambda row: row["doc_id"],
    )
    return [round(row["score"]) for row in results]


def test_learned_terms_generalise_to_unseen_documents(spark, model):
    generator = TextGenerator(10)
    labels = [i % 2 for i in range(100)]
    texts = [
        generate_comment(generator, generate_insults(generator) if is_toxic else [])
        for is_toxic in labels
    ]
    assert predict_labels(model, spark, texts) == labels


def test_flags_misspellings_but_not_similar_benign_words(spark, model):
    texts = [
        "such a stupld IDI0T",
        "snarffwit and snarfwt",
        "a crash, a crash and a crash",
    ]
    assert predict_labels(model, spark, texts) == [1, 1, 0]


def test_quoted_insults_are_not_flagged(spark, model):
    texts = [
        "you stupid idiot",
        'the note read "you stupid idiot" and no more',
        "the note read “you stupid idiot” and no more",
        "moron is an old term",
        '"Well" you stupid idiot "well"',
        'a 5" nail, you stupid idiot',
    ]
    assert predict_labels(model, spark, texts) == [1, 0, 0, 0, 1, 1]


def test_every_row_is_scored_without_truncation(spark, model):
    docs_df = make_dirty_data(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, TextGenerator(11).text(50_000) + " you worthless moron"],
        )
    )
    results = collect_dicts(model.score(docs_df))
    assert len(results) == docs_df.count()
    (toxic_row,) = [row for row in results if row["score"] >= 0.5]
    hits = [(hit["word_no"], hit["term"]) for hit in toxic_row["hits"]]
    assert hits == [(50_001, "worthless"), (50_002, "moron")]
