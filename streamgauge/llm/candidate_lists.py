"""Tiled candidate pair generation from posting lists, skipping pairs that are already resolved.

Both similarity joins build an inverted index of their sets by `key`. A posting list containing a
cluster of near-duplicates would produce a quadratic number of pairs. The joins therefore resolve
such clusters first by comparing each member with one anchor, then generate only pairs in which at
least one member is still unresolved (`open`).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, explode, pmod, sequence, when

from streamgauge.llm.steps import MaterializedRows
from streamgauge.operators.joins import lookup

# Approximate maximum number of posting list members per join key on each side of the join.
TILE_MEMBERS = 512

# Skip salting up to this many pairs: one task can handle them even if they all share one set.
UNSALTED_PAIRS = 50_000


def exact_fraction(threshold: float) -> Fraction:
    """Convert a decimal Jaccard threshold to an exact fraction, so that ties count as matches."""
    if not 0.05 <= threshold <= 1:
        raise ValueError("the threshold must lie between 0.05 and 1")
    return Fraction(threshold).limit_denominator(10_000)


def meets_jaccard_threshold(
    threshold: Fraction, overlap: Column, size_sum: Column
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    scale = threshold.numerator + threshold.denominator
    return (
        overlap.cast("bigint") * scale >= size_sum.cast("bigint") * threshold.numerator
    )


def tile_count(members: Column) -> Column:
    """Return the number of tiles needed for the given member count, or 0 for no members."""
    return ceil(members / TILE_MEMBERS).cast("int")


def assign_tiles(members: DataFrame, member_id: Column) -> DataFrame:
    """Add a `tile` column, numbered from 0 up for open members and from -1 down for resolved ones.

    The `open_tiles` and `settled_tiles` columns hold the posting list's tile count for each group.
    """
    open_tile = when(col("open"), pmod(member_id, "open_tiles"))
    tile = open_tile.otherwise(-1 - pmod(member_id, "settled_tiles")).cast("int")
    return members.withColumn("tile", tile).drop("open_tiles", "settled_tiles")


def replicate_to_partner_tiles(members: DataFrame) -> DataFrame:
    """Replicate open members to every `tile`, and resolved members to the open tiles only."""
    min_tile = when(col("open"), -col("settled_tiles")).otherwise(0)
    tiles = when(
        min_tile < col("open_tiles"), sequence(min_tile, col("open_tiles") - 1)
    )
    return members.withColumn("tile", explode(tiles)).drop(
        "open_tiles", "settled_tiles"
    )


def join_pair_sets(
    pairs: MaterializedRows, sets: DataFrame, x_keys: list[str], y_keys: list[str]
) -> DataFrame:
    """Add `x_set` and `y_set` to each pair by joining `sets` on `x_keys` and `y_keys`.

    `sets` must have its key columns first, followed by the set column.
    """
    joined = pairs.rows
    for join_keys, other_keys, set_column in (
        (y_keys, x_keys, "y_set"),
        (x_keys, y_keys, "x_set"),
    ):
        side = sets.toDF(*join_keys, set_column)
        skip_salting = pairs.size <= UNSALTED_PAIRS
        joined = (
            joined.join(side, join_keys)
            if skip_salting
            else lookup(joined, side, join_keys, other_keys, "inner")
        )
    return joined
