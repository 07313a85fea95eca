"""Small synthetic corpora with many duplicates, near-duplicates and edge-case texts."""

import re
from random import Random

from streamgauge.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    *(
        None,
        None,
        "",
        "",
        " \t\n\x0b\x0c\r",
        "\n\n",
        "one",
        "One",
        "two words",
        "two  words\n",
    ),
    *(
        "żółw 🐢 Żółw",
        "no break space\x1f\x85here",
        "nul\x00byte nul nul\x00",
        "x" * 5_000,
    ),
    *("la " * 300, "Straße STRASSE İstanbul ΟΔΟΣ é ́x", "it's <|endoftext|> 1,000'll"),
]

# Column names the operators use internally, which may collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "size count key label score line line_no kept words bucket node component original digest "
    "start shard row rank taken target prefix open version split hits"
).split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator(Random):
    """Generate random words of two to four syllables, mixed with a few frequent stop words."""

    def word(self):
        if self.random() < 0.3:
            return self.choice(["a", "of", "the", "in"])
        syllables = range(self.randint(2, 4))
        return "".join(
            self.choice("bdgkmpvz") + self.choice("aeiou") for _ in syllables
        )

    def words(self, count):
        return [self.word() for _ in range(count)]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, words, num_edits):
        """Return a copy of `words` with `num_edits` random inserts, deletes or substitutions."""
        words = list(words)
        for _ in range(num_edits):
            position = self.randint(0, len(words))
            num_removed, num_added = self.choice([(0, 1), (1, 0), (1, 1)])
            words[position : position + num_removed] = self.words(num_added)
        return words

    def spaced(self, words):
        """Join the words, appending random whitespace other than line feeds to each."""
        separators = [" "] * 6 + ["  ", "\t", "\r", "\x0b\x0c"]
        return "".join(word + self.choice(separators) for word in words)


def documents(spark, texts, sources=None, partitions=3):
    """Build a documents DataFrame from the texts, with sequential IDs starting at 0."""
    sources = sources or [None] * len(texts)
    rows = [
        dict(doc_id=i, text=text, source=sources[i]) for i, text in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(
        partitions, "doc_id"
    )


def make_dirty_data(df, key_col="doc_id"):
    """Add duplicate rows, rows with null keys, and columns that collide with internal names."""
    subset_df = df.filter(f"{key_col} % 3 = 0")
    dirty_df = df.union(subset_df).union(
        subset_df.withColumn(key_col, subset_df[key_col] + None)
    )
    return dirty_df.selectExpr(
        "*", *(f"map('made', 'up') as `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )
