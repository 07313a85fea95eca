"""Brute-force reference implementations of the corpus operators in pure Python."""

from fractions import Fraction
from itertools import combinations

from tests.llm.corpora import words_of


def edit_distances(pattern, text, free_start=False):
    """Return the edit distance from `pattern` to each prefix of `text`.

    With `free_start`, return the minimum distance to any suffix of each prefix.
    """
    row = [0 if free_start else length for length in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def is_similar(left, right, threshold):
    overlap = len(left & right)
    return overlap and overlap >= Fraction(str(threshold)) * (
        len(left) + len(right) - overlap
    )


def shingles(text, width):
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def similarity_groups(texts, width, threshold):
    """Return (index, shingle count, lowest index in its connected component) for each text."""
    shingle_sets, groups = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if groups[i] != groups[j] and is_similar(
            shingle_sets[i], shingle_sets[j], threshold
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return list(zip(range(len(texts)), map(len, shingle_sets), groups))


def without_similar_lines(texts, threshold):
    """Return (index, line count, removed line count, deduplicated text) for each text."""
    seen_token_sets, results = set(), []
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in lines:
            tokens = frozenset(words_of(line))
            if not any(
                is_similar(tokens, other, threshold) for other in seen_token_sets
            ):
                kept_lines.append(line)
            seen_token_sets.add(tokens)
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(kept_lines),
                text and "\n".join(kept_lines),
            )
        )
    return results
