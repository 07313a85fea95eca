"""Join and union helpers that tolerate data skew."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from streamgauge.storage.sizing import MAX_SKETCHES, fits_broadcast
from streamgauge.storage.workspace import materialize

# A key is hot if it has at least this fraction of the rows, so there are at most 500 hot keys.
HOT_KEY_MIN_SHARE = 0.002

# Hot keys get one salt value per cluster core, subject to this minimum.
MIN_SALTS = 256

# Approximate number of rows per side in each tile of a hot key in a many-to-many join.
TILE_ROWS = 250


def union_by_name(*parts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result by a shared key replaces a multi-way outer join with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def is_frequent_key_candidate(
    rows: DataFrame, key: Sequence[str], share: float
) -> Column:
    """Build a predicate matching all keys with at least `share` of the rows, up to `1 / share` keys.

    Uses a single-pass frequency sketch of the key hashes, so false positives are possible.
    """
    key_hash = xxhash64(*key)
    hashes = rows.select(key_hash.alias("key")).coalesce(MAX_SKETCHES)
    return key_hash.isin(hashes.freqItems(["key"], share).first()[0])


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Join facts to a dimension table using a broadcast join or a salted join.

    A small dimension is broadcast. Otherwise the facts are scanned for hot keys, including null,
    and only those keys' dimension rows are replicated per salt. The salt hashes the `spread_by`
    columns and the partition ID, which distributes even exact duplicates and is deterministic
    across task retries. Set `costly` to materialize expensive facts before the scan.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(on), how)
    facts = materialize(facts) if costly else facts
    hot_key_salts = max(MIN_SALTS, facts.sparkSession.sparkContext.defaultParallelism)
    num_salts = when(
        is_frequent_key_candidate(facts, on, HOT_KEY_MIN_SHARE), hot_key_salts
    ).otherwise(1)
    salt = pmod(xxhash64(*spread_by, spark_partition_id()), num_salts).cast("int")
    salted_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        facts.withColumn("_salt", salt)
        .join(salted_dimension, [*on, "_salt"], how)
        .drop("_salt")
    )


@dataclass(frozen=True)
class Hubs:
    """Hot keys (hubs) of a many-to-many join, tiled because their output is too large for one task.

    Adaptive query execution (AQE) detects skew from input size, so it misses keys whose few input
    rows produce many output rows. Only hub rows are replicated, once per tile they take part in.
    """

    grids: DataFrame | None

    @classmethod
    def among(cls, key_counts: DataFrame) -> "Hubs":
        """Detect hubs from three columns: the key and upper bounds on its left and right row counts."""
        key_counts = key_counts.toDF("_hub", "_left", "_right")
        grids = key_counts.filter(f"double(_left) * _right > {TILE_ROWS**2}").select(
            "_hub",
            *(ceil(col(side) / TILE_ROWS).alias(side) for side in ("_left", "_right")),
        )
        return cls(None if grids.isEmpty() else materialize(grids))

    def join(
        self,
        left: DataFrame,
        left_key: Column,
        right: DataFrame,
        right_key: Column,
        how: str,
        only_if: Column | bool = True,
    ) -> DataFrame:
        """Run an inner or left join. In a left join, a matched hub row may also appear unmatched."""
        condition = (left_key == right_key) & only_if
        if self.grids is None:
            return left.join(right, condition, how)
        left = self._tiled(left, left_key, "_left", "_right")
        right = self._tiled(right, right_key, "_right", "_left")
        tiled_condition = condition & expr("_left_tile = _right_tile")
        return left.join(right.hint("merge"), tiled_condition, how).drop(
            "_left_tile", "_right_tile"
        )

    def _tiled(self, rows: DataFrame, key: Column, side: str, other: str) -> DataFrame:
        grids = broadcast(self.grids) if fits_broadcast(self.grids) else self.grids
        coordinates = {side: pmod(xxhash64(*rows.columns), side), other: col("_across")}
        tile_id = coordinates["_left"] * col("_right") + coordinates["_right"]
        # An explicit partition count prevents AQE from coalescing the small tiles again.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            rows.join(grids, key == col("_hub"), "left")
            .fillna(1, [side, other])
            .withColumn("_across", explode(sequence(lit(0), col(other) - 1)))
            .select(*rows.columns, tile_id.alias(f"{side}_tile"))
            .repartition(num_partitions, key, f"{side}_tile")
        )
