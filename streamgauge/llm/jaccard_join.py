"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

With shingles ordered by rarity, similar sets share two shingles in their short prefixes. This is
solved as a size-aware overlap join (Deng, Tao and Li, "Overlap Set Similarity Joins with
Theoretical Guarantees", 2018): small sets enumerate the shingle pairs in their prefix and join on
those pairs; large sets scan the posting list of each prefix shingle and count their overlap with
each other set. The size boundary between small and large is chosen to minimise the total cost.
"""

from fractions import Fraction
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    max_by,
    min_by,
    posexplode,
    struct,
    xxhash64,
)

from streamgauge.llm.candidate_lists import (
    exact_fraction,
    assign_tiles,
    replicate_to_partner_tiles,
    meets_jaccard_threshold,
    tile_count,
    join_pair_sets,
)
from streamgauge.llm.forest import connected_components
from streamgauge.llm.shingles import (
    BITMAP_COLUMNS,
    MIN_SHARED_SHINGLES,
    build_set_profiles,
    build_full_sets,
)
from streamgauge.llm.steps import MaterializedRows, broadcast_if_small, store
from streamgauge.llm.tables import deduplicate_by_key
from streamgauge.llm.tasks import Batches, map_partitions, repartition_if_few_files

# A posting list is treated as skewed if it would generate more than this many pairs per member.
CROWDED_PAIRS = 128

# Estimated fraction of the other sets in a shingle's posting list that remain in a pair's list.
# Rare shingles are mostly shared through copying, so they tend to co-occur.
_PAIR_LIST_SHARE = 0.25


def similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the lowest id in its component.

    Two documents share an edge if their shingle sets (see `build_full_sets`) have a Jaccard
    similarity of at least `threshold`. The result is exact, though pairs already known to be
    connected are skipped. `same_set_id` is the lowest id with an identical set. Sets smaller than
    `boundary` count as small; this only affects performance and defaults to a cost-based choice.

    Texts that are null or have no words match nothing. Rows with a null id are dropped, and the
    rest are deduplicated by id.
    """
    share = exact_fraction(threshold)
    docs = deduplicate_by_key(docs, "doc_id", "text")
    profiles = store(
        build_set_profiles(
            repartition_if_few_files(docs, "doc_id"), shingle_words, share
        )
    ).rows
    duplicates = store(_find_exact_duplicates(profiles))
    sets = profiles.filter("size > 0").join(duplicates.join_side(), "doc_id", "anti")
    boundary = choose_size_boundary(sets, share) if boundary is None else boundary
    join = _SimilarityJoin(docs, shingle_words, share)
    components = join.connect(
        _prune_postings(_build_postings(sets, share, boundary), share)
    )
    return (
        profiles.join(duplicates.join_side(), "doc_id", "left")
        .withColumn("node", coalesce("original", "doc_id"))
        .select("doc_id", "size", "node")
        .transform(components.looked_up_by, "node", "doc_id", "left")
        .select(
            "doc_id",
            col("size").cast("bigint").alias("n_shingles"),
            coalesce("component", "node").alias("component_id"),
            col("node").alias("same_set_id"),
        )
    )


def choose_size_boundary(sets: DataFrame, share: Fraction) -> int:
    """Return the cheapest small/large size boundary, using eight size buckets per doubling."""
    pair_lengths_sql = (
        f"size(prefix) + {_PAIR_LIST_SHARE}D * (list_lengths - size(prefix))"
    )
    buckets = (
        sets.groupBy(floor(8 * log2("size")))
        .agg(
            F.max("size").alias("size"),
            F.sum(expr(f"(size(prefix) - 1) / 2 * ({pair_lengths_sql})")).alias(
                "subsets"
            ),
            F.sum("list_lengths").alias("scans"),
        )
        .collect()
    )

    def estimate_cost(boundary: int) -> float:
        enumeration_cost = sum(row.subsets for row in buckets if row.size < boundary)
        return enumeration_cost + sum(
            row.scans for row in buckets if row.size >= share * boundary
        )

    sizes = sorted(row.size for row in buckets)
    max_boundary = ceil((max(sizes, default=0) + 1) / share)
    return min([0, *(size + 1 for size in sizes), max_boundary], key=estimate_cost)


def _find_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Map each duplicate `doc_id` to `original`, the lowest id with the same shingle set."""
    fingerprints = profiles.filter("size > 0").select("doc_id", "fingerprint")
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    duplicates = store(groups.filter("n > 1")).looked_up_by(
        fingerprints, "fingerprint", "doc_id"
    )
    return duplicates.filter("doc_id != original").select("doc_id", "original")


def _build_postings(sets: DataFrame, share: Fraction, boundary: int) -> DataFrame:
    """Build the inverted index, with one row per set and posting list `key`.

    A match on the key accounts for `weight` shared shingles. If these are among the first two the
    sets share, `reach` is an upper bound on their overlap. Sets with the same `witness` share
    earlier shingles and are already paired in other posting lists.
    """

    def select_postings(
        df: DataFrame, key: str, weight: str, witness: str
    ) -> DataFrame:
        expressions = {
            "key": key,
            "weight": weight,
            "witness": witness,
            "reach": "size - j + 1",
        }
        columns = (expr(sql).alias(name) for name, sql in expressions.items())
        return df.select("doc_id", "size", *BITMAP_COLUMNS, *columns)

    shingles = sets.select("*", posexplode("prefix").alias("j", "shingle"))
    pair_postings = select_postings(
        shingles.filter(f"size < {boundary} and j > 0").withColumn(
            "i", expr("explode(sequence(0, j - 1))")
        ),
        key="xxhash64(prefix[i], shingle)",
        weight=f"{MIN_SHARED_SHINGLES}",
        witness="if(j > 1, hash(prefix[if(i < j - 1, j - 1, i - 1)]), null)",
    )
    # Tiny sets can meet the threshold with one shared shingle, so pair keys alone would miss them.
    is_tiny = f"size <= {int(1 / share)}"
    shingle_postings = select_postings(
        shingles.filter(f"size >= {ceil(share * boundary)} or {is_tiny}"),
        key="shingle",
        weight=f"if({is_tiny}, {MIN_SHARED_SHINGLES}, 1)",
        witness="if(j > 1, hash(prefix[j - 2], prefix[j - 1]), null)",
    )
    return pair_postings.union(shingle_postings)


def _is_indexed(share: Fraction) -> Column:
    """Check whether a posting is in the indexing prefix, used for the smaller set of a pair."""
    return meets_jaccard_threshold(share, col("reach"), 2 * col("size"))


def _prune_postings(postings: DataFrame, share: Fraction) -> DataFrame:
    """Drop posting lists that cannot yield a pair (most lists), shuffling only keys to find them."""
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("members"), bool_or(_is_indexed(share)).alias("is_indexed")
    )
    shared_keys = store(
        key_stats.filter("members > 1 and is_indexed").select("key", "members")
    )
    return store(postings.join(shared_keys.join_side(), "key")).rows


class _SimilarityJoin:
    """Generates and verifies candidate pairs, updating connected components incrementally."""

    def __init__(self, docs: DataFrame, shingle_words: int, share: Fraction):
        self._docs = docs
        self._shingle_words = shingle_words
        self._share = share
        self._groups = MaterializedRows(
            docs.selectExpr("doc_id as node", "doc_id as component").limit(0), 0
        )

    def connect(self, postings: DataFrame) -> MaterializedRows:
        """Map each connected `node` to its `component`, omitting each component's lowest node.

        Skewed posting lists are compared against anchors as long as that halves their pair count.
        """
        skewed = postings.filter(col("members") > CROWDED_PAIRS)
        prev_n_pairs = float("inf")
        for attempt in count():
            if skewed.isEmpty():
                break
            members = store(
                self._flagged(skewed).filter(col("n_open") > CROWDED_PAIRS)
            ).rows
            n_pairs = members.agg(F.sum(col("n_open").cast("double"))).first()[0]
            if not n_pairs or n_pairs > prev_n_pairs / 2:
                break
            self._link(self._anchor_pairs(members, attempt))
            skewed = members.select(postings.columns)
            prev_n_pairs = n_pairs
        self._link(self._remaining_pairs(self._flagged(postings)))
        return self._groups

    def _flagged(self, postings: DataFrame) -> DataFrame:
        """Add `component`, and flag postings outside their list's largest component as `open`."""
        labelled = postings.join(
            self._groups.join_side(), expr("doc_id = node"), "left"
        )
        labelled = labelled.withColumn(
            "component", coalesce("component", "doc_id")
        ).drop("node")
        key_stats = (
            labelled.groupBy("key", "component")
            .count()
            .groupBy("key")
            .agg(
                max_by("component", "count").alias("largest"),
                F.max("count").alias("n_settled"),
                expr("sum(count) - max(count) as n_open"),
            )
        )
        open_keys = store(key_stats.filter("n_open > 0")).join_side()
        return labelled.join(open_keys, "key").withColumn(
            "open", expr("component != largest")
        )

    def _anchor_pairs(self, members: DataFrame, attempt: int) -> DataFrame:
        """Pair each list's members with two `open` anchors: one random, one with fewest rarer shingles."""
        random_key = xxhash64("doc_id", lit(attempt))
        member = struct("doc_id", "component", "size", *BITMAP_COLUMNS)
        anchor_aggs = (
            min_by(member, order)
            for order in (random_key, struct(expr("size - reach"), random_key))
        )
        key_anchors = (
            members.filter("open")
            .groupBy("key")
            .agg(array(*anchor_aggs).alias("picks"))
        )
        anchors = store(key_anchors.select("key", inline("picks"))).join_side()
        candidates = (
            members.alias("x").join(anchors.alias("y"), "key").filter(self._may_link())
        )
        return candidates.selectExpr("x.doc_id as x", "y.doc_id as y").distinct()

    def _remaining_pairs(self, members: DataFrame) -> DataFrame:
        """Return cross-component pairs with enough prefix overlap; `y` is the smaller set."""
        members = members.withColumns(
            {
                f"{kind}_tiles": tile_count(col(f"n_{kind}"))
                for kind in ("open", "settled")
            }
        )
        x = replicate_to_partner_tiles(members)
        y = assign_tiles(members.filter(_is_indexed(self._share)), F.hash("doc_id"))
        return (
            x.alias("x")
            .join(y.alias("y"), ["key", "tile"])
            .filter("y.size < x.size or y.size = x.size and y.doc_id < x.doc_id")
            .filter("coalesce(x.witness != y.witness, true)")
            .filter(
                meets_jaccard_threshold(
                    self._share, least("x.reach", "y.reach"), expr("x.size + y.size")
                )
            )
            .filter(self._may_link())
            .groupBy(col("x.doc_id").alias("x"), col("y.doc_id").alias("y"))
            .agg(F.sum("y.weight").alias("shared"))
            .filter(col("shared") >= MIN_SHARED_SHINGLES)
            .drop("shared")
        )

    def _may_link(self) -> Column:
        """Check that `x` and `y` are in different components and pass size and bitmap filters."""
        hamming_sql = " + ".join(
            f"bit_count(x.{name} ^ y.{name})" for name in BITMAP_COLUMNS
        )
        max_overlap = expr(
            f"least(x.size, y.size, (x.size + y.size - ({hamming_sql})) >> 1)"
        )
        is_disconnected = expr("x.component != y.component")
        return is_disconnected & meets_jaccard_threshold(
            self._share, max_overlap, expr("x.size + y.size")
        )

    def _link(self, pairs: DataFrame) -> None:
        """Verify candidate pairs on their full shingle sets and merge the components of matches."""
        candidates = store(pairs)
        if not candidates.size:
            return
        doc_ids = candidates.rows.selectExpr("explode(array(x, y)) as doc_id")
        doc_ids = broadcast_if_small(doc_ids.distinct(), 2 * candidates.size)
        sets = store(
            build_full_sets(
                self._docs.join(doc_ids, "doc_id", "semi"), self._shingle_words
            )
        )
        pair_sets = join_pair_sets(candidates, sets.rows, ["x"], ["y"])
        edges = map_partitions(
            pair_sets, partial(_filter_similar_pairs, self._share), "x bigint, y bigint"
        )
        prev_groups = self._groups
        self._groups = store(
            connected_components(
                edges.union(prev_groups.rows), candidates.size + prev_groups.size
            )
        )


def _filter_similar_pairs(share: Fraction, batches: Batches) -> Batches:
    def is_similar(x: pa.Scalar, y: pa.Scalar) -> bool:
        merged = np.sort(np.frombuffer(x.as_py() + y.as_py(), np.uint64))
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return overlap * share.denominator >= (len(merged) - overlap) * share.numerator

    for batch in batches:
        mask = np.fromiter(
            map(is_similar, batch["x_set"], batch["y_set"]), bool, len(batch)
        )
        yield batch.select(["x", "y"]).filter(mask)
