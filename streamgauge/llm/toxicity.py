"""Score toxicity using fuzzy lexicon matches weighted by their context."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, desc, inline

from streamgauge.llm.arrays import to_list_array
from streamgauge.llm.fitting import fit_logistic, sigmoid
from streamgauge.llm.lexicon import LexiconAutomaton
from streamgauge.llm.steps import store
from streamgauge.llm.tables import sample_labelled_documents
from streamgauge.llm.tasks import map_texts, repartition_if_few_files
from streamgauge.llm.toxic_terms import INSULTS, learn_toxic_terms
from streamgauge.llm.words import Words

# Context window in words on each side of a term. Quotation marks may be twice as far away.
CONTEXT_WORDS = 5

QUOTATION_MARKS = '"“”„«»'

# Cue words for direct address (the term targets the reader) and reported speech (it is mentioned).
ADDRESS_WORDS = ["you", "your", "youre", "yourself"]
REPORT_WORDS = "called means quote quoted said says slur term word wrote".split()

# Term weight multipliers for each context type.
QUOTED, REPORTED, ADDRESSED = 0.1, 0.4, 2.0

# Size limit for the allowlist of harmless fuzzy matches. The most frequent words are kept.
MAX_HARMLESS_WORDS = 50_000

_PRIOR_COEFFICIENTS = (-4.0, 6.0, 0.0)

_SCORE_SCHEMA = """
    doc_id bigint, score double, abuse double, doubt double, n_words bigint,
    hits array<struct<word_no: long, word: string, term: string, edits: long, context: double>>"""


class Term(NamedTuple):
    """A lowercase lexicon term with its weights for exact and misspelt matches."""

    text: str
    weight: float = 1.0
    misspelt_weight: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression over weighted lexicon hits, with an allowlist of harmless words."""

    terms: tuple[Term, ...]
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        known_terms: Iterable[str] = INSULTS,
        max_rows: int = 20_000,
    ) -> "ToxicityModel":
        """Fit to `labels.toxic` on up to `max_rows` documents, using priors if there are no labels.

        Fuzzy matches in non-toxic documents are allowlisted as false positives. The more of these
        appear in only one document, the more are likely unseen, lowering the `misspelt_weight`.
        """
        sample = store(
            sample_labelled_documents(docs, labels, "toxic", max_rows).repartition(
                "doc_id"
            )
        ).rows
        precisions = learn_toxic_terms(sample) | dict.fromkeys(known_terms, 1.0)
        false_positives = (
            cls(tuple(map(Term, precisions)))
            .score(sample.filter("label = 0"))
            .select("doc_id", inline("hits"))
            .filter("edits > 0")
            .groupBy("word", "term")
            .agg(count_distinct("doc_id").alias("docs"))
            .orderBy(desc("docs"), "word")
            .take(MAX_HARMLESS_WORDS)
        )
        singleton_counts = Counter(row.term for row in false_positives if row.docs == 1)
        terms = (
            Term(t, p**2, p**2 / (1 + singleton_counts[t]))
            for t, p in precisions.items()
        )
        model = cls(tuple(terms), frozenset(row.word for row in false_positives))
        scored = model.score(sample).join(sample.select("doc_id", "label"), "doc_id")
        table = scored.select("doc_id", "abuse", "doubt", "n_words", "label").toArrow()
        _, *inputs, targets = (
            column.to_numpy() for column in table.sort_by("doc_id").columns
        )
        fitted = fit_logistic(
            _build_features(*inputs), targets, np.array(_PRIOR_COEFFICIENTS)
        )
        return replace(model, coefficients=tuple(fitted))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, a `score` from 0 to 1, and the `hits` that explain it.

        `abuse` is the sum of each hit's weight times its `context` factor, and `doubt` is the
        weighted mean of `1 - weight`. Null or empty text has no hits and a low score. Rows are
        scored independently, including those with null or duplicate ids.
        """
        df = repartition_if_few_files(
            docs.select(col("doc_id").cast("bigint"), "text"), "doc_id"
        )
        return map_texts(df, self._score_batch, _SCORE_SCHEMA)

    def _score_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.folded(batch["text"])
        encoded = words.strings().dictionary_encode()
        codes = encoded.indices.to_numpy()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        term_texts = tuple(term.text for term in self.terms)
        term_ids, edits = _get_automaton(term_texts).match(vocab)
        term_ids[
            [code for code in np.flatnonzero(edits) if vocab[code] in self.harmless]
        ] = -1
        positions = np.flatnonzero(term_ids[codes] >= 0)
        term_ids, edits, doc_indices = (
            term_ids[codes[positions]],
            edits[codes[positions]],
            words.owners(positions),
        )
        factors = _context_factors(words, encoded, positions)
        weights = np.array([term[1:] for term in self.terms]).reshape(-1, 2)[
            term_ids, np.sign(edits)
        ]
        abuse = np.bincount(doc_indices, weights * factors, len(batch)).astype(float)
        uncertainty_sum = np.bincount(
            doc_indices, (1 - weights) * weights * factors, len(batch)
        )
        uncertainty = np.clip(uncertainty_sum / np.maximum(abuse, 1e-9), 0, 1)
        hits = {
            "word_no": positions - words.bounds[doc_indices],
            "word": encoded.dictionary.take(codes[positions]),
            "term": pa.array(term_texts, pa.string()).take(term_ids),
            "edits": edits,
            "context": factors,
        }
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": sigmoid(
                    _build_features(abuse, uncertainty, words.counts)
                    @ self.coefficients
                ),
                "abuse": abuse,
                "doubt": uncertainty,
                "n_words": words.counts,
                "hits": to_list_array(
                    pa.record_batch(hits).to_struct_array(),
                    np.searchsorted(positions, words.bounds),
                ),
            }
        )


@lru_cache(maxsize=1)
def _get_automaton(terms: tuple[str, ...]) -> LexiconAutomaton:
    """Return one automaton per worker so that tasks share its cached states."""
    return LexiconAutomaton(terms)


def _build_features(
    abuse: np.ndarray, uncertainty: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Build the feature matrix. Length only affects uncertain hits, as long texts get more by chance."""
    log_abuse = np.log1p(abuse)
    length_interaction = (
        np.tanh(log_abuse) * np.sqrt(uncertainty) * np.log1p(n_words / 100)
    )
    return np.column_stack((np.ones(len(abuse)), log_abuse, length_interaction))


def _context_factors(
    words: Words, encoded: pa.DictionaryArray, positions: np.ndarray
) -> np.ndarray:
    """Return each hit's multiplier: lower if quoted or reported, higher for direct address."""
    doc_indices = words.owners(positions)

    def is_near(cues: list[str]) -> np.ndarray:
        is_cue = pc.is_in(encoded.dictionary, pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        cue_positions = np.flatnonzero(is_cue[encoded.indices.to_numpy()])
        start = np.maximum(positions - CONTEXT_WORDS, words.bounds[doc_indices])
        end = np.minimum(positions + CONTEXT_WORDS + 1, words.bounds[doc_indices + 1])
        return np.searchsorted(cue_positions, start) < np.searchsorted(
            cue_positions, end
        )

    conditions = [
        _is_quoted(words, positions),
        is_near(REPORT_WORDS),
        is_near(ADDRESS_WORDS),
    ]
    return np.select(conditions, [QUOTED, REPORTED, ADDRESSED], 1.0)


def _is_quoted(words: Words, positions: np.ndarray) -> np.ndarray:
    """Return whether each word is enclosed by nearby quotation marks in the same document."""
    data = words.data
    for mark in map(str.encode, QUOTATION_MARKS[1:]):
        data = data.replace(mark, b'"'.ljust(len(mark)))
    quote_offsets = np.append(
        np.flatnonzero(np.frombuffer(data, np.uint8) == ord('"')), len(data)
    )
    doc_indices = words.owners(positions)
    closing = np.searchsorted(quote_offsets, words.starts[positions])
    is_open = (
        closing - np.searchsorted(quote_offsets, words.text_starts[doc_indices])
    ) % 2 == 1
    start, end = (
        np.searchsorted(words.starts, quote_offsets[i]) for i in (closing - 1, closing)
    )
    is_nearby = np.maximum(positions - start, end - 1 - positions) <= 2 * CONTEXT_WORDS
    return (
        is_open
        & is_nearby
        & (quote_offsets[closing] < words.text_starts[doc_indices + 1])
    )
