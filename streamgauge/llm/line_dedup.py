"""Near-duplicate line removal using an exact set-similarity join.

The join is PPJoin (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Each line's tokens are sorted by ascending frequency, and candidate pairs must pass the prefix,
length and positional filters. A token parity bitmap bounds the overlap further (Sandes et al.,
2020), and the remaining candidates are verified against their full token sets. The implementation
uses only built-in Spark functions, so no Python runs on the executors.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    contains,
    count_if,
    element_at,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    posexplode_outer,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from streamgauge.llm.candidate_lists import (
    TILE_MEMBERS,
    exact_fraction,
    assign_tiles,
    replicate_to_partner_tiles,
    meets_jaccard_threshold,
    tile_count,
    join_pair_sets,
)
from streamgauge.llm.steps import MaterializedRows, broadcast_if_small, store
from streamgauge.llm.tables import deduplicate_by_key
from streamgauge.llm.tasks import repartition_if_few_files
from streamgauge.session import default_settings
from streamgauge.storage.sizing import estimated_bytes

# Tokens are counted in at most 2**MAX_CELL_BITS hash buckets. Every task gets one byte per bucket.
MAX_CELL_BITS = 22

# Groups of at least this many likely near-duplicates are resolved before the main join.
FAMILY_LINES = 8

# Tokens in roughly this many lines or more get a separate posting list per line-size band.
BANDED_LINES = 128

# Lines with at least this many tokens use a 128-bit bitmap instead of a 64-bit one.
_WIDE_BITMAP_TOKENS = 72

# The bitmap filter is weak on long lines, so require one extra prefix match per this many tokens.
_TOKENS_PER_EXTRA_HIT = 96

_BAND_STARTS = (8, 16, 32, 64, 128, 256, 512, 1024)
_LEVELS_PER_DOUBLING = 3
_ANCHORS_PER_LIST = 4

# Counting is memory-bound, so it is fastest with one compact hash map that holds all buckets.
_FAST_MAP_BITS = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
_VECTORIZED_MAP_CONF = {"spark.sql.codegen.aggregate.map.vectorized.enable": "true"}

_LINE_KEY = ["doc_id", "line_no"]
_EARLIER_LINE_KEY = ["earlier_doc_id", "earlier_line_no"]


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines whose token set has Jaccard similarity >= `threshold` with any earlier line's.

    Lines are split on line feeds and ordered by `doc_id`, then line number. An earlier line counts
    as a match even if it is removed too. Tokens are split on ASCII whitespace and not normalized;
    lines without tokens are always kept. Returns `doc_id`, `n_lines`, `n_removed` and the
    remaining `text`.

    A null text has no lines and stays null. Rows with a null id are dropped, and the rest are
    deduplicated by id. Tokens are compared by their 64-bit hashes.
    """
    share = exact_fraction(threshold)
    docs = deduplicate_by_key(docs, "doc_id", "text")
    bucket_bits = min(
        MAX_CELL_BITS, (estimated_bytes(docs) // 1024 + 1024).bit_length()
    )
    docs = repartition_if_few_files(docs, "doc_id")
    lines, exact_duplicates = _split_exact_duplicates(docs, bucket_bits, share)
    frequent_postings = store(
        _index(lines, share).filter(_is_frequent(TILE_MEMBERS))
    ).rows
    early_candidates = _pair_by_prefix_ending(lines, share).union(
        _anchor_pairs(frequent_postings, share)
    )
    early_matches = _verify_pairs(docs, early_candidates.distinct(), share)
    candidates = _candidate_pairs(
        _flagged(lines, early_matches),
        _flagged(frequent_postings, early_matches),
        share,
    )
    join_matches = _verify_pairs(docs, candidates, share)
    return _drop_lines(docs, exact_duplicates, early_matches, join_matches)


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", posexplode_outer(split("text", "\n")).alias("line_no", "line")
    )


def _split_on_whitespace(text: Column) -> Column:
    """Tokenize a line, leaving in empty strings. Splitting on one fixed character is fastest."""
    # Searching binary data takes half as long as searching a string.
    whitespace_checks = (
        contains(text.cast("binary"), lit(char.encode())) for char in "\t\v\f\r"
    )
    normalized = when(
        reduce(or_, whitespace_checks), regexp_replace(text, r"\s", " ")
    ).otherwise(text)
    return split(normalized, " ")


def _build_token_sets(lines: DataFrame) -> DataFrame:
    """Return each line's key with its distinct token hashes in `tokens`."""
    hashes = transform(_split_on_whitespace(col("line")), lambda token: xxhash64(token))
    tokens = array_remove(array_distinct(hashes), xxhash64(lit("")))
    return lines.select(*_LINE_KEY, tokens.alias("tokens"))


def _quantize_count(count: Column) -> Column:
    """Quantize a count to a log scale that fits in seven bits."""
    return least(floor(log2(count + 1) * _LEVELS_PER_DOUBLING), lit(127))


def _build_code_table(token_sets: DataFrame, bucket_bits: int) -> Column:
    """Build a lookup table of one-byte XOR masks, per bucket, that turn token hashes into codes.

    A hash's bucket is its leading bits. A code is the hash with its leading byte replaced by the
    bucket's quantized line frequency across the corpus, so codes sort rarest first.
    """
    spark = token_sets.sparkSession
    # Lines without tokens are counted under the sentinel -1, which is not a valid bucket.
    bucket = coalesce(_hash_bucket(col("col"), bucket_bits).cast("int"), lit(-1))
    counts = (
        token_sets.select(explode_outer("tokens")).groupBy(bucket.alias("id")).count()
    )
    xor_mask = _quantize_count(coalesce("count", lit(0))).bitwiseXOR(
        shiftright("id", bucket_bits - 8)
    )
    entries = sort_array(collect_list(col("id") * 256 + xor_mask))
    table = (
        spark.range(2**bucket_bits)
        .select(col("id").cast("int"))
        .join(counts, "id", "left")
        .agg(transform(entries, _lowest_byte).alias("table"))
    )
    with default_settings(
        spark, {_FAST_MAP_BITS: str(min(bucket_bits + 1, 20)), **_VECTORIZED_MAP_CONF}
    ):
        return store(table).rows.scalar()


def _lowest_byte(number: Column) -> Column:
    return shiftright(shiftleft(number, 56), 56).cast("tinyint")


def _hash_bucket(token: Column, bucket_bits: int) -> Column:
    return shiftrightunsigned(token, 64 - bucket_bits)


def _split_exact_duplicates(
    docs: DataFrame, bucket_bits: int, share: Fraction
) -> tuple[DataFrame, MaterializedRows]:
    """Return the profile of the first line with each token set, and the keys of its duplicates.

    Lines are tokenized once for both counting and ranking. The token sets use a lot of disk, so
    they are unpersisted before any shuffle of the profiles.
    """
    with ExitStack() as stack:
        with _persist_on_disk(_build_token_sets(_lines(docs))) as token_sets:
            profiles = stack.enter_context(
                _persist_on_disk(_build_profiles(token_sets, bucket_bits, share))
            )
            duplicates = store(_find_exact_duplicates(profiles))
        unique_profiles = profiles.drop("set_hash").join(
            duplicates.join_side(), _LINE_KEY, "anti"
        )
        return _store_hashes(unique_profiles), duplicates


@contextmanager
def _persist_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame on executor disks for the duration of the `with` block."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist(blocking=True)


def _store_hashes(rows: DataFrame) -> DataFrame:
    """Materialize without Parquet dictionary encoding, which is wasted on mostly unique hashes."""
    with default_settings(rows.sparkSession, {"parquet.enable.dictionary": "false"}):
        return store(rows).rows


def _build_profiles(
    token_sets: DataFrame, bucket_bits: int, share: Fraction
) -> DataFrame:
    """Compute each line's `size`, `prefix` of rarest codes, bitmaps, set hash and `ending` hash."""

    def encode_token(token: Column) -> Column:
        xor_mask = col("table")[_hash_bucket(token, bucket_bits)].cast("bigint")
        # Spark only sorts an array without boxing if its elements are non-nullable.
        return coalesce(token.bitwiseXOR(shiftleft(xor_mask, 56)), lit(0))

    size = col("size")
    ending_hash = xxhash64(try_element_at("prefix", lit(-2)), element_at("prefix", -1))
    return (
        token_sets.withColumns(
            {
                "size": F.size("tokens"),
                "table": _build_code_table(token_sets, bucket_bits),
            }
        )
        .filter(size > 0)
        .withColumn("codes", sort_array(transform("tokens", encode_token)))
        .select(
            *_LINE_KEY,
            "size",
            xxhash64("codes").alias("set_hash"),
            F.slice(
                "codes", 1, size - _min_overlap(size, share) + _min_prefix_overlap(size)
            ).alias("prefix"),
            _parity_bitmap(64).alias("bits"),
            when(size >= _WIDE_BITMAP_TOKENS, _parity_bitmap(128))
            .otherwise(0)
            .alias("upper_bits"),
        )
        .withColumn("ending", ending_hash)
    )


def _parity_bitmap(num_buckets: int) -> Column:
    """Bucket the tokens by hash and return the count parities of the last 64 buckets as bits."""
    bit_masks = ", ".join(
        ["0L"] * (num_buckets - 64) + [f"shiftleft(1L, {bit})" for bit in range(64)]
    )
    token_mask = f"array({bit_masks})[token & {num_buckets - 1}]"
    return expr(f"aggregate(tokens, 0L, (bits, token) -> bits ^ {token_mask})")


def _min_overlap(size: Column, share: Fraction) -> Column:
    """Return the token overlap a line of this size needs, which is also a match's minimum size."""
    return ceil(size.cast("bigint") * share.numerator / share.denominator).cast("int")


def _min_prefix_overlap(size: Column) -> Column:
    """Return how many prefix tokens a line of this size must share with a longer match."""
    return 1 + (size / _TOKENS_PER_EXTRA_HIT).cast("int")


def _find_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Find lines with the same token set as an earlier line, comparing set hashes and bitmaps."""
    # Spark uses hash aggregation for a numeric min, but falls back to sorting for a struct min.
    position = col("doc_id").cast("decimal(19, 0)") * 2**31 + col("line_no")
    first_occurrences = (
        profiles.groupBy("set_hash", col("bits").alias("first_bits"))
        .agg(F.min(position).alias("first"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    candidates = store(first_occurrences.drop("count")).looked_up_by(
        profiles, "set_hash", "doc_id"
    )
    is_duplicate = (col("bits") == col("first_bits")) & (position > col("first"))
    return candidates.filter(is_duplicate).select(_LINE_KEY)


def _pair_by_prefix_ending(lines: DataFrame, share: Fraction) -> DataFrame:
    """Group lines by prefix ending, and pair each large group's lines with its earliest line."""
    large_groups = lines.groupBy("ending").count().filter(col("count") >= FAMILY_LINES)
    grouped_lines = lines.join(
        store(large_groups.select("ending")).join_side(), "ending", "semi"
    )
    members = store(grouped_lines.select("ending", _line_summary().alias("x"))).rows
    anchors = store(members.groupBy("ending").agg(F.min("x").alias("y")))
    x = col("x")
    y = col("y")
    pairs = members.join(anchors.join_side(), "ending")
    return pairs.filter((x > y) & _passes_bitmap_filter(x, y, share)).select(
        _order_pair_columns(x, y)
    )


def _anchor_pairs(frequent_postings: DataFrame, share: Fraction) -> DataFrame:
    """Pair the lines in each long posting list with the earliest few lines of that list."""
    members = frequent_postings.select("code", _line_summary().alias("x"))
    rank = row_number().over(
        Window.partitionBy("code").orderBy("x.doc_id", "x.line_no")
    )
    long_lists = (
        frequent_postings.groupBy("code").count().filter(col("count") > TILE_MEMBERS)
    )
    anchors = (
        members.join(long_lists, "code", "semi")
        .withColumn("place", rank)
        .filter(col("place") <= _ANCHORS_PER_LIST)
        .selectExpr("code", "x as y")
    )
    x = col("x")
    y = col("y")
    pairs = members.join(store(anchors).join_side(), "code")
    return pairs.filter((x > y) & _passes_bitmap_filter(x, y, share)).select(
        _order_pair_columns(x, y)
    )


def _line_summary() -> Column:
    return struct(*_LINE_KEY, "size", "bits", "upper_bits")


def _flagged(lines: DataFrame, known_duplicates: MaterializedRows) -> DataFrame:
    """Add an `open` flag that is true for lines not yet known to be duplicates."""
    duplicate_flags = known_duplicates.join_side().withColumn("open", lit(False))
    return lines.join(duplicate_flags, _LINE_KEY, "left").fillna(True, "open")


def _build_postings(lines: DataFrame) -> DataFrame:
    """Explode each prefix into one row per `code`.

    `reach` is an upper bound on a pair's overlap if this code is among the first they share.
    """
    postings = lines.select("*", posexplode("prefix").alias("place", "code"))
    max_overlap = col("size") - col("place") + _min_prefix_overlap(col("size")) - 1
    return postings.withColumn("reach", max_overlap).drop("prefix", "place")


def _index(lines: DataFrame, share: Fraction) -> DataFrame:
    """Build the size-banded index postings that lines of equal or greater size probe."""
    band = when(_is_frequent(BANDED_LINES), _size_band(col("size"))).otherwise(0)
    postings = _build_postings(lines).filter(
        meets_jaccard_threshold(share, col("reach"), 2 * col("size"))
    )
    return postings.withColumn("code", col("code").bitwiseXOR(band))


def _build_probes(lines: DataFrame, share: Fraction) -> DataFrame:
    """Replicate each posting to every band that the length and positional filters allow."""
    size = col("size")
    scale = share.numerator + share.denominator
    max_match_size = least(
        size, floor(col("reach").cast("bigint") * scale / share.numerator) - size
    )
    bands = sequence(_size_band(col("shortest")), _size_band(col("longest")))
    bands = when(_is_frequent(BANDED_LINES), bands).otherwise(array(lit(0)))
    return (
        _build_postings(lines)
        .withColumns({"shortest": _min_overlap(size, share), "longest": max_match_size})
        .withColumn("band", explode(bands))
        .withColumn("code", col("code").bitwiseXOR(col("band")))
    )


def _size_band(size: Column) -> Column:
    return sum((size >= start).cast("int") for start in _BAND_STARTS)


def _is_frequent(min_lines: int) -> Column:
    """Check whether the token may occur in at least `min_lines` lines.

    A token's frequency is an upper bound on the length of its posting lists.
    """
    return shiftright("code", 56) >= _quantize_count(lit(min_lines))


def _candidate_pairs(
    lines: DataFrame, frequent_postings: DataFrame, share: Fraction
) -> DataFrame:
    """Generate all candidate pairs whose later line is not already a known duplicate.

    Line `x` probes with its full prefix. Line `y`, no longer than `x`, is indexed by a shorter one.
    """
    tile_counts = store(_count_long_list_tiles(frequent_postings))
    probes, x = _pack_postings(
        replicate_to_partner_tiles(
            _with_tile_counts(_build_probes(lines, share), tile_counts)
        ),
        "x",
    )
    index_postings = _with_tile_counts(_index(lines, share), tile_counts)
    index, y = _pack_postings(assign_tiles(index_postings, F.hash(*_LINE_KEY)), "y")
    y_is_earlier = _position(y) < _position(x)
    # Ordered for branch prediction: the first check nearly always fails, while sizes are 50/50.
    may_match = (
        _within_hamming_bound(bit_count(x["bits"].bitwiseXOR(y["bits"])), x, y, share)
        & (y["size"] <= x["size"])
        & meets_jaccard_threshold(
            share, least(x["reach"], y["reach"]), x["size"] + y["size"]
        )
        & _passes_bitmap_filter(x, y, share)
        & meets_jaccard_threshold(share, y["size"], x["size"] + y["size"])
        & ((y["size"] < x["size"]) | y_is_earlier)
        & when(y_is_earlier, x["undecided"]).otherwise(y["undecided"])
    )
    return (
        probes.join(index, (x["key"] == y["key"]) & may_match)
        .groupBy(
            *_order_pair_columns(x, y), _min_prefix_overlap(y["size"]).alias("needed")
        )
        .count()
        .filter("count >= needed")
        .drop("count", "needed")
    )


def _pack_postings(postings: DataFrame, alias: str) -> tuple[DataFrame, Column]:
    """Bit-pack small fields in pairs, and return the postings with a struct that unpacks them.

    Every column costs eight bytes per shuffled row, and postings dominate the shuffle volume.
    """
    packed = postings.selectExpr(
        "doc_id",
        "bits",
        "upper_bits",
        "bigint(hash(code, tile)) << 32 | reach as listed",
        "bigint(size) << 32 | bigint(line_no) << 1 | int(undecided) as line",
    )
    unpack_exprs = (
        *(f"{alias}.{name}" for name in ("doc_id", "bits", "upper_bits")),
        f"{alias}.listed >>> 32 as key",
        f"{alias}.listed << 32 >> 32 as reach",
        f"{alias}.line >> 32 as size",
        f"int({alias}.line << 32 >>> 33) as line_no",
        f"{alias}.line & 1 = 1 as undecided",
    )
    return packed.alias(alias), struct(*map(expr, unpack_exprs))


def _count_long_list_tiles(frequent_postings: DataFrame) -> DataFrame:
    """Count the tiles each long posting list needs for its open lines and its known duplicates."""
    return (
        frequent_postings.groupBy("code")
        .agg(
            count_if("open").alias("n_open"), count_if(~col("open")).alias("n_settled")
        )
        .filter(expr("n_open + n_settled") > TILE_MEMBERS)
        .select(
            "code",
            tile_count(col("n_open")).alias("open_tiles"),
            tile_count(col("n_settled")).alias("settled_tiles"),
        )
    )


def _with_tile_counts(postings: DataFrame, tile_counts: MaterializedRows) -> DataFrame:
    """Add tile counts to postings. A short list is one tile whose members all count as open."""
    return (
        postings.join(tile_counts.join_side(), "code", "left")
        .withColumns(
            {"undecided": col("open"), "open": expr("open or open_tiles is null")}
        )
        .fillna({"open_tiles": 1, "settled_tiles": 0})
    )


def _position(line: Column) -> Column:
    return struct(*(line[name].alias(name) for name in _LINE_KEY))


def _passes_bitmap_filter(x: Column, y: Column, share: Fraction) -> Column:
    """Check the bitmap bound: each differing bit implies a token found in only one line."""
    both_wide = least(x["size"], y["size"]) >= _WIDE_BITMAP_TOKENS
    upper_diff = when(both_wide, x["upper_bits"].bitwiseXOR(y["upper_bits"])).otherwise(
        0
    )
    lower_diff = x["bits"].bitwiseXOR(y["bits"]).bitwiseXOR(upper_diff)
    return _within_hamming_bound(
        bit_count(upper_diff) + bit_count(lower_diff), x, y, share
    )


def _within_hamming_bound(
    tokens: Column, x: Column, y: Column, share: Fraction
) -> Column:
    """Check whether two lines can match given a symmetric difference of size `tokens`."""
    total_size = x["size"] + y["size"]
    return meets_jaccard_threshold(
        share, shiftright(total_size - tokens, 1), total_size
    )


def _order_pair_columns(x: Column, y: Column) -> list[Column]:
    later, earlier = (func(_position(x), _position(y)) for func in (greatest, least))
    return [later[name].alias(name) for name in _LINE_KEY] + [
        earlier[name].alias(f"earlier_{name}") for name in _LINE_KEY
    ]


def _verify_pairs(
    docs: DataFrame, pairs: DataFrame, share: Fraction
) -> MaterializedRows:
    """Return the later line's key for each pair whose full token sets meet the threshold."""
    stored_pairs = store(pairs)
    later = stored_pairs.rows.select(_LINE_KEY)
    earlier = stored_pairs.rows.select(_EARLIER_LINE_KEY)
    if not stored_pairs.size:
        return MaterializedRows(later, 0)
    line_keys = store(later.union(earlier).distinct()).join_side()
    lines = _lines(docs.join(line_keys, "doc_id", "semi")).join(
        line_keys, _LINE_KEY, "semi"
    )
    token_sets = _store_hashes(_build_token_sets(lines))
    overlap = F.size(array_intersect("x_set", "y_set"))
    is_similar = meets_jaccard_threshold(
        share, overlap, F.size("x_set") + F.size("y_set")
    )
    matches = join_pair_sets(
        stored_pairs, token_sets, _LINE_KEY, _EARLIER_LINE_KEY
    ).filter(is_similar)
    return store(matches.select(_LINE_KEY).distinct())


def _drop_lines(docs: DataFrame, *unwanted: MaterializedRows) -> DataFrame:
    """Remove the given lines. Small key sets are broadcast to avoid shuffling the texts."""
    removed_keys = reduce(
        DataFrame.union, (part.rows.select(_LINE_KEY) for part in unwanted)
    )
    removed_by_doc = removed_keys.groupBy("doc_id").agg(
        collect_list("line_no").alias("gone")
    )
    retained_line_nos = (
        "array_except(sequence(0, size(lines) - 1), coalesce(gone, array()))"
    )
    return (
        docs.join(
            broadcast_if_small(removed_by_doc, sum(part.size for part in unwanted)),
            "doc_id",
            "left",
        )
        .withColumn("lines", split("text", "\n"))
        .selectExpr(
            "doc_id",
            "coalesce(array_size(lines), 0L) as n_lines",
            "coalesce(array_size(gone), 0L) as n_removed",
            rf"array_join(transform({retained_line_nos}, no -> lines[no]), '\n') as text",
        )
    )
