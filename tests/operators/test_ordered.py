"""Test that the chunked operators match a sequential scan of each key's sorted rows."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct

from streamgauge.operators import ordered
from streamgauge.sources.tables import create_local_dataframe
from tests.support.compare import assert_same_rows
from tests.support.rows import at

KEYS = [None, "rare", "hot", "hot", "hot"]


@pytest.mark.parametrize("chunk_width", [1, 7, 1_000])
def test_aggregates_over_preceding_rows(spark, chunk_width):
    rng = Random(chunk_width)
    rows = [
        {
            "key": rng.choice(KEYS),
            "place": position,
            "amount": rng.choice([None, -2, 5]),
        }
        for position in rng.sample(range(-100, 100), 80)
    ]
    result = ordered.with_preceding_aggregates(
        create_local_dataframe(spark, rows, "key string, place int, amount bigint"),
        ["key"],
        order=["place"],
        chunk=floor(col("place") / chunk_width),
        total=(F.sum, col("amount")),
        previous=(F.max, col("place")),
    )

    def compute_expected(row):
        preceding = [
            r for r in rows if r["key"] == row["key"] and r["place"] < row["place"]
        ]
        amounts = [r["amount"] for r in preceding if r["amount"] is not None]
        previous = max((r["place"] for r in preceding), default=None)
        return row["place"], sum(amounts) if amounts else None, previous

    assert_same_rows(
        result.select("place", "total", "previous"), map(compute_expected, rows)
    )


@pytest.mark.parametrize(("gap", "chunk_width"), [(1, 4), (3, 10), (5, 2), (2, 1_000)])
def test_intervals_merge_across_chunks(spark, gap, chunk_width):
    rng = Random(gap)
    intervals = [
        {"key": rng.choice(KEYS), "low": low, "high": low + rng.choice([0, 0, 1, 25])}
        for low in rng.choices(range(-300, 300), k=120)
    ]
    expected = []
    for interval in sorted(intervals, key=lambda row: (row["key"] or "", row["low"])):
        if (
            expected
            and expected[-1][0] == interval["key"]
            and interval["low"] - expected[-1][2] <= gap
        ):
            key, low, high, parts = expected.pop()
            expected.append((key, low, max(high, interval["high"]), parts + 1))
        else:
            expected.append((interval["key"], interval["low"], interval["high"], 1))
    df = create_local_dataframe(spark, intervals, "key string, low bigint, high bigint")
    result = ordered.merge_intervals(
        df.withColumn("parts", lit(1)), ["key"], gap, chunk_width, parts=F.sum
    )
    assert_same_rows(result.select("key", "low", "high", "parts"), expected)


@pytest.mark.parametrize("prune", [False, True], ids=["all events", "near probes"])
def test_recent_events_window_bounds_are_inclusive(spark, prune):
    rng, lookback_seconds = Random(3), 10

    def make_timestamped_rows(count):
        return [
            {"id": i, "key": rng.choice(KEYS), "ts": at(seconds=rng.randrange(200))}
            for i in range(count)
        ]

    probes = make_timestamped_rows(25)
    events = make_timestamped_rows(150)
    schema = "id int, key string, ts timestamp"
    probes_df = create_local_dataframe(spark, probes, schema)
    events_df = create_local_dataframe(spark, events, schema)
    if prune:
        events_df = ordered.filter_events_near_probes(
            events_df, probes_df, "key", lookback_seconds, spread_by=["id"]
        )
        assert events_df.count() < len(events)
    result = ordered.with_recent_events(
        probes_df,
        events_df.withColumns({"seen": lit(1), "last": struct("ts", "id")}),
        "key",
        lookback_seconds,
        sums=["seen"],
        latest=["last"],
    )

    def compute_expected(probe):
        recent = [
            (event["ts"], event["id"])
            for event in events
            if probe["key"] is not None
            and event["key"] == probe["key"]
            and 0 <= (probe["ts"] - event["ts"]).total_seconds() <= lookback_seconds
        ]
        return probe["id"], len(recent), max(recent)[1] if recent else None

    assert_same_rows(
        result.selectExpr("id", "seen", "last.id as last_id"),
        map(compute_expected, probes),
    )
