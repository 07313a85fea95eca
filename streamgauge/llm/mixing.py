"""Mix sources by target weight into shards that are each an unbiased sample of the mixture.

Each source's documents are concatenated in a seeded order, for several epochs if needed, and the
stream is split into blocks up to the source's target. A tree of multivariate hypergeometric splits
allocates these exact quotas to shards, giving every shard the counts a global shuffle would
without performing one. Each shard then samples a disjoint range from a permutation of each
source's blocks and shuffles them locally.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    shiftright,
    struct,
    xxhash64,
)

from streamgauge.llm.draws import permute, split_quotas
from streamgauge.llm.steps import store
from streamgauge.llm.tables import deduplicate_by_key
from streamgauge.llm.tasks import (
    Batches,
    map_partitions,
    map_texts,
    repartition_if_few_files,
    shuffle_partition_count,
)
from streamgauge.llm.words import WORD_PATTERN, Words
from streamgauge.sources.tables import create_local_dataframe

# Source targets are computed in driver memory and broadcast. Exceeding this limit raises an error.
MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class Mix:
    """The documents in a mixture and their assignment to shards and blocks.

    `documents` has `doc_id`, `source`, `size` in words, `source_size` and the source's `target`.
    `pieces` has one row per document segment in a block: the block's `shard` and `position`, the
    segment's `offset` in the block, `doc_id`, zero-based `epoch` and `first_word`, and `n_words`.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return `documents` with the number of words sampled, including repeats, in `taken`."""
        totals = self.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(totals, "doc_id", "left").fillna(0, "taken")

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return `pieces` with each segment's words joined by single spaces in `text`."""
        piece = struct(*(name for name in self.pieces.columns if name != "doc_id"))
        pieces_by_doc = self.pieces.groupBy("doc_id").agg(
            collect_list(piece).alias("pieces")
        )
        return (
            deduplicate_by_key(docs, "doc_id", "text")
            .join(pieces_by_doc, "doc_id")
            .withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
            .select("doc_id", "words", inline("pieces"))
            .withColumn(
                "text", expr("array_join(slice(words, first_word + 1, n_words), ' ')")
            )
            .drop("words")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> Mix:
    """Mix documents (`doc_id`, `source`, `text`) up to `budget_share` of their total word count.

    `weights` maps sources to weights, or is a callable that builds the mapping from the sources,
    passed in code point order with null last. Sources without a weight are not sampled. Each
    source contributes its target rounded to a whole word, so at most one document per source is
    truncated. The result depends on the seed and the rows, but not on row order or partitioning.

    Null is treated as a regular source, and a null text has no words. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    spark = docs.sparkSession
    unique_docs = repartition_if_few_files(
        deduplicate_by_key(docs, "doc_id", "source", "text"), "doc_id"
    )
    doc_sizes = store(
        map_texts(
            unique_docs, _count_words, "doc_id bigint, source string, size bigint"
        )
    ).rows
    source_sizes = _collect_source_sizes(doc_sizes)
    weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = capped_targets(source_sizes, weights, budget_share, max_epochs)
    sources = create_local_dataframe(
        spark,
        [
            dict(
                name=name,
                source_no=i,
                source_size=source_sizes[name],
                target=float(target),
                words=round(target),
            )
            for i, (name, target) in enumerate(targets.items())
        ],
        "name string, source_no bigint, source_size bigint, target double, words bigint",
    )
    documents = doc_sizes.join(broadcast(sources), expr("source <=> name")).drop("name")
    quotas = np.array(
        [-(-round(target) // block_words) for target in targets.values()], np.int64
    )
    num_shards = -(-int(quotas.sum()) // blocks_per_shard)
    block_assignments = map_partitions(
        spark.range(
            num_shards,
            numPartitions=max(1, min(num_shards, shuffle_partition_count(spark))),
        ),
        partial(_sample_blocks, quotas, num_shards, seed),
        "shard bigint, position bigint, source_no bigint, block bigint",
    )
    pieces = _split_into_blocks(
        _assign_start_offsets(documents.filter("size > 0"), seed), block_words
    )
    return Mix(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        block_assignments.join(pieces, ["source_no", "block"]).drop(
            "source_no", "block"
        ),
    )


def capped_targets(
    sizes: Mapping[Source, int], weights: Weights, budget_share: float, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate the budget by weight, capping sources at `max_epochs` and reallocating any excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights can't be negative")
    positive_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name)
    }
    budget = Fraction(budget_share) * sum(sizes.values())
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for name in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        targets[name] = min(
            budget * positive_weights[name] / remaining_weight, max_epochs * sizes[name]
        )
        budget = budget - targets[name]
        remaining_weight = remaining_weight - positive_weights[name]
    return targets


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    word_counts = pa.array(Words.split(batch["text"]).counts)
    return batch.select(["doc_id", "source"]).append_column("size", word_counts)


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).orderBy(asc_nulls_last("source"))
    )
    source_sizes = dict(totals.take(MAX_SOURCES + 1))
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return source_sizes


def _assign_start_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add each document's `start` offset within its source, ordering documents by a seeded hash.

    Running totals are computed per hash range, so no task has to sort an entire source.
    """
    range_bits = shuffle_partition_count(documents.sparkSession).bit_length() + 2
    bucketed_docs = documents.withColumn(
        "order", xxhash64("doc_id", lit(seed))
    ).withColumn("range", shiftright("order", 64 - range_bits))
    running_total = F.sum("total").over(
        Window.partitionBy("source_no").orderBy("range")
    )
    range_starts = (
        bucketed_docs.groupBy("source_no", "range")
        .agg(F.sum("size").alias("total"))
        .select(
            "source_no", "range", (running_total - col("total")).alias("range_start")
        )
    )
    range_window = Window.partitionBy("source_no", "range").orderBy("order", "doc_id")
    return bucketed_docs.join(range_starts, ["source_no", "range"]).withColumn(
        "start", col("range_start") + F.sum("size").over(range_window) - col("size")
    )


def _split_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Split documents into segments at block boundaries, up to each source's target word count."""
    blocks_expr = f"sequence(begin div {block_words}, (stop - 1) div {block_words})"
    return (
        documents.filter("start < words")
        .withColumn(
            "epoch", expr("explode(sequence(0, (words - start - 1) div source_size))")
        )
        .withColumn("begin", expr("epoch * source_size + start"))
        .withColumn("stop", expr("least(begin + size, words)"))
        .withColumn("block", explode(expr(blocks_expr)))
        .withColumn("cut", greatest("begin", col("block") * block_words))
        .selectExpr(
            "source_no",
            "block",
            f"cut % {block_words} as offset",
            "doc_id",
            "epoch",
            "cut - begin as first_word",
            f"least(stop, (block + 1) * {block_words}) - cut as n_words",
        )
    )


def _sample_blocks(
    quotas: np.ndarray, shards: int, seed: int, batches: Batches
) -> Batches:
    for batch in batches:
        shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
        for shard, sources, sample_indices in split_quotas(
            quotas, shards, shard_range, seed
        ):
            yield pa.record_batch(
                {
                    "shard": np.full(len(sample_indices), shard),
                    "position": np.random.default_rng([seed, shard]).permutation(
                        len(sample_indices)
                    ),
                    "source_no": sources,
                    "block": permute(
                        sample_indices, quotas[sources], sources + (seed << 20)
                    ),
                }
            )
