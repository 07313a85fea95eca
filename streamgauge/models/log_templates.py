"""Log template mining from token frequencies alone, with no special rules for digits or ids.

Messages are split into tokens and delimiters, then grouped by delimiter sequence. Within a group,
a template's constant tokens appear at the same positions in all of its messages, so they share
the same high frequency, while each value of a variable is rarer. That observation is from Yu et
al., "Brain: Log Parsing with Bidirectional Parallel Tree" (2023). This implementation uses two
aggregations instead of a tree and needs no pairwise message comparisons.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    unhex,
    xxhash64,
)

from streamgauge.operators import logs
from streamgauge.operators.joins import lookup
from streamgauge.operators.json_lines import computed_once
from streamgauge.storage.workspace import materialize

PLACEHOLDER = "<*>"

_WORD = r"""[^\s,:;=(){}\[\]"']+"""


def assign_templates(records: DataFrame, min_values: int = 3) -> DataFrame:
    """Assign each record a message `template` and the `parameters` for its placeholders.

    Substituting the parameters reconstructs the original message. A position is only a variable
    if it has at least `min_values` distinct tokens. Records without a message have no template.
    """
    messages = materialize(
        records.select("message")
        .dropna()
        .distinct()
        .select(
            unhex(sha2("message", 256)).alias("digest"),
            xxhash64("message").alias("handle"),
            regexp_extract_all("message", lit(_WORD), 0).alias("words"),
            split("message", _WORD).alias("gaps"),
        )
        .withColumn("shape", xxhash64("gaps"))
    )
    candidates = materialize(_build_candidate_templates(messages, min_values))
    templates = materialize(
        _render_templates(_confirm_variables(candidates, min_values))
    )
    digests = logs.deduplicate_records(
        records, unhex(sha2("message", 256)).alias("digest")
    )
    return lookup(digests, templates, ["digest"], spread_by=["record_id"]).drop(
        "digest"
    )


def _build_candidate_templates(messages: DataFrame, min_values: int) -> DataFrame:
    """Add candidate variable positions (`suspected`) and a hash of the constant parts (`draft`)."""
    # Shuffle compact hashes instead of text. A collision can degrade a template but loses no text.
    tokens = messages.select("handle", "shape", posexplode("words")).selectExpr(
        "handle", "pos as place", "xxhash64(shape, pos, col) as word"
    )
    frequent_tokens = materialize(
        tokens.groupBy("word").count().filter(col("count") >= min_values)
    )
    # Each collected list is bounded by the message's length, regardless of the number of messages.
    token_counts = (
        lookup(tokens, frequent_tokens, ["word"], spread_by=["handle"], how="inner")
        .groupBy("handle")
        .agg(
            sort_array(collect_list(struct("count", "place")), asc=False).alias(
                "common"
            )
        )
    )
    # Constant tokens are at least as frequent as the most frequent pair with equal counts.
    frequency_threshold = """coalesce(
        get(filter(common, (entry, at) -> entry.count = get(common, at + 1).count), 0).count,
        get(common, 0).count)"""
    # If a message has no frequent tokens, treat all of its tokens as constant.
    positions = "transform(words, (word, place) -> place)"
    constant_positions = f"coalesce(sort_array(filter(common, entry -> entry.count >= level).place), {positions})"
    return (
        messages.join(token_counts, "handle", "left")
        .transform(computed_once, "level", expr(frequency_threshold))
        .withColumn("fixed", expr(constant_positions))
        .selectExpr(
            *messages.columns,
            f"array_except({positions}, fixed) as suspected",
            "xxhash64(shape, fixed, transform(fixed, place -> get(words, place))) as draft",
        )
    )


def _confirm_variables(candidates: DataFrame, min_values: int) -> DataFrame:
    """Add `variables`: the candidate positions with enough distinct tokens within a template."""
    variables = (
        candidates.selectExpr(
            "draft",
            "inline(transform(suspected, at -> struct(at, words[at]))) as (place, word)",
        )
        .groupBy("draft", "place")
        .agg(count_distinct("word").alias("values"))
        .filter(col("values") >= min_values)
        .groupBy("draft")
        .agg(collect_list("place").alias("variables"))
    )
    return lookup(candidates, materialize(variables), ["draft"], spread_by=["digest"])


def _render_templates(messages: DataFrame) -> DataFrame:
    # A token containing the literal placeholder becomes a parameter to keep templates unambiguous.
    is_variable = (
        f"array_contains(variables, place) is true or contains(word, '{PLACEHOLDER}')"
    )
    segment = f"if({is_variable}, '{PLACEHOLDER}', word) || gaps[place + 1]"
    template = expr(
        f"gaps[0] || array_join(transform(words, (word, place) -> {segment}), '')"
    )
    return messages.withColumn("template", template).select(
        "digest",
        xxhash64("template").alias("template_id"),
        "template",
        expr(f"filter(words, (word, place) -> {is_variable})").alias("parameters"),
    )
