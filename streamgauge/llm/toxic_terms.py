"""Toxic lexicon terms: a built-in seed list, plus terms learned from labelled documents."""

from collections import Counter
from functools import partial
from heapq import nlargest
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr

from streamgauge.llm.arrays import to_list_array
from streamgauge.llm.lexicon import STEM_WILDCARD
from streamgauge.llm.tasks import map_texts
from streamgauge.llm.words import Words

# Common English insults that seed the lexicon without any labels.
INSULTS = (
    "asshole bastard clown cretin disgusting dumbass idiot imbecile jerk loser moron pathetic "
    "scum stupid trash worthless"
).split()

STEM_LENGTHS = range(4, 10)

# A stem is counted once per distinct matching word in a document, up to this limit.
MAX_OCCURRENCES = 4

# Minimum fraction of a learned term's occurrences that must be in toxic documents.
MIN_PRECISION = 0.6

# Smooth precision with this many extra non-toxic occurrences to offset selection bias.
_PSEUDOCOUNT = 2

# Maximum number of candidates sent to tasks for voting.
MAX_CANDIDATES = 20_000

# Votes per toxic document, and the fraction of its top term's score that a term needs to get one.
_VOTES, _SHARE_OF_BEST = 3, 0.2


def learn_toxic_terms(sample: DataFrame) -> dict[str, float]:
    """Return the words and stems that predict toxicity in `sample`, mapped to their precision.

    A candidate's likelihood ratio must exceed the document count. Even so, some words occur only
    in toxic documents by chance, especially in duplicated ones. A candidate is therefore kept
    only if it ranks at or near the top in at least one toxic document.
    """
    n_docs, n_toxic = sample.agg(count("*"), count_if(col("label") == 1)).first()
    if n_toxic in (0, n_docs):
        return {}
    base_rate = n_toxic / n_docs
    log_likelihood_ratio = f"""toxic * ln(toxic / uses / {base_rate}D)
        + coalesce((uses - toxic) * ln((1 - toxic / uses) / {1 - base_rate}D), 0)"""
    candidates = (
        map_texts(sample, _count_terms, "term string, uses bigint, toxic bigint")
        .groupBy("term")
        .agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"))
        .filter(expr("toxic / uses") >= max(MIN_PRECISION, base_rate))
        .selectExpr(
            "term",
            f"toxic / (uses + {_PSEUDOCOUNT})",
            f"{log_likelihood_ratio} as evidence",
        )
        .filter(col("evidence") >= log(n_docs))
        .orderBy(desc("evidence"), "term")
        .take(MAX_CANDIDATES)
    )
    rank_keys = _score_candidates({row.term: row.evidence for row in candidates})
    votes = map_texts(
        sample.filter("label = 1"), partial(_vote, rank_keys), "term string"
    )
    selected = {row.term for row in votes.distinct().collect()}
    return {term: precision for term, precision, _ in candidates if term in selected}


def _score_candidates(scores: dict[str, float]) -> dict[str, tuple]:
    """Map candidates to ranking keys, dropping stems that don't outscore their longer terms."""
    redundant_stems = {
        stem
        for term in scores
        for stem in _candidate_terms(term.removesuffix(STEM_WILDCARD))[1:]
        if scores.get(stem, 0) <= scores[term]
    }
    return {term: (scores[term], term) for term in scores.keys() - redundant_stems}


def _candidate_terms(word: str) -> list[str]:
    return [
        word,
        *(word[:size] + STEM_WILDCARD for size in STEM_LENGTHS if size < len(word)),
    ]


def _word_lists(batch: pa.RecordBatch) -> list:
    words = Words.folded(batch["text"])
    return to_list_array(words.strings(), words.bounds).to_numpy(zero_copy_only=False)


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    counts, toxic_counts = Counter(), Counter()
    for words, label in zip(_word_lists(batch), batch["label"].to_pylist()):
        doc_terms = Counter(
            term
            for word in set(words)
            if len(word) <= 40
            for term in _candidate_terms(word)
        )
        terms = [
            term
            for term, n in doc_terms.items()
            for _ in range(min(n, MAX_OCCURRENCES))
        ]
        counts.update(terms)
        if label:
            toxic_counts.update(terms)
    schema = pa.schema({"term": pa.string(), "uses": pa.int64(), "toxic": pa.int64()})
    columns = [
        list(counts),
        list(counts.values()),
        [toxic_counts[term] for term in counts],
    ]
    return pa.record_batch(columns, schema)


def _vote(merits: dict[str, tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
    selected = set()
    for words in _word_lists(batch):
        matches = {
            max(merits.get(term, ()) for term in _candidate_terms(word))
            for word in set(words)
        }
        top_k = nlargest(_VOTES, matches - {()})
        selected.update(
            match[-1] for match in top_k if match[0] >= _SHARE_OF_BEST * top_k[0][0]
        )
    return pa.record_batch({"term": pa.array(list(selected), pa.string())})
