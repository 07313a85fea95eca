"""Keyword search over log records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    concat,
    concat_ws,
    explode_outer,
    forall,
    lit,
    lower,
    regexp_replace,
    split,
    transform,
    trim,
    unix_micros,
    when,
)

from streamgauge.functions import clock
from streamgauge.operators.json_lines import computed_once
from streamgauge.operators.logs import deduplicate_records, route_records
from streamgauge.operators.ordered import with_preceding_aggregates
from streamgauge.storage.workspace import materialize

SEARCHED_COLUMNS = ("message", "exception_type", "exception_message", "stack")


def search_records(records: DataFrame, searches: Sequence[str]) -> DataFrame:
    """Return non-debug records that contain all terms of a search, with its 1-based `search_no`.

    A term is a lowercased sequence of letters and digits, and only whole terms match. `hit_no`
    ranks each search's hits, newest first. All searches share one pass over the records.
    """
    search_terms = array(*(split(trim(_terms(lit(text))), " ") for text in searches))

    def get_matching_search_no(terms: Column, index: Column) -> Column:
        def contains_term(term: Column) -> Column:
            return (term == "") | col("_terms").contains(
                concat(lit(" "), term, lit(" "))
            )

        return when(forall(terms, contains_term), index + 1)

    tokenized = computed_once(
        records, "_terms", _terms(concat_ws(" ", *SEARCHED_COLUMNS))
    )
    matches = transform(
        search_terms.cast("array<array<string>>"), get_matching_search_no
    )
    hits = route_records(
        tokenized.withColumn("search_no", explode_outer(matches)).filter(
            "search_no > 0"
        )
    )
    output_columns = ("destination", "session_id", "ts", "message")
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    newest_first = {"age": -unix_micros("ts"), "tie": bitwise_not("record_id")}
    ranked = with_preceding_aggregates(
        materialize(
            deduplicate_records(hits, "search_no", *output_columns)
        ).withColumns(newest_first),
        ["search_no"],
        order=list(newest_first),
        chunk=-clock.time_bucket_index("ts", clock.MINUTE),
        newer=(F.sum, lit(1)),
    )
    return ranked.selectExpr(
        "search_no", "record_id", "coalesce(newer, 0) + 1 as hit_no", *output_columns
    )


def _terms(text: Column) -> Column:
    """Normalize text to lowercase alphanumeric terms, each surrounded by spaces."""
    padded = concat(lit(" "), text, lit(" "))
    return lower(regexp_replace(padded, r"[^\p{L}\p{Nd}]+", " "))
