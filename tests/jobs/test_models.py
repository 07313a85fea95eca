"""Test that models recover synthetic patterns and generalize to held-out rows without leakage."""

import json
from collections import defaultdict
from math import dist, log
from random import Random
from statistics import fmean

import pytest

from streamgauge.models.log_templates import PLACEHOLDER
from streamgauge.plans.logs.jobs import log_template_mining, log_volume_forecast
from streamgauge.plans.periods import SECOND_WEEK
from streamgauge.plans.progress.jobs import query_workload_clusters
from streamgauge.plans.runs.jobs import failure_cause_ranking, run_failure_prediction
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.rows import (
    at,
    make_cpu_sample,
    make_log_record,
    progress,
    make_run_end,
    make_run_start,
    write_tables,
)


def test_template_mining_recovers_templates_and_reconstructs_messages(
    spark, tmp_path, awkward
):
    rng = Random(1)
    templates = [
        "batch <*> wrote <*> rows",
        "batch <*> read <*> files",
        "user=<*> signed in from [<*>]",
        "cache is warm",
        "cache is cold",
    ]
    expected = dict(enumerate(rng.choices(templates, k=400), start=1_000))

    def render(template, values):
        first, *parts = template.split(PLACEHOLDER)
        return first + "".join(
            value + part for value, part in zip(values, parts, strict=False)
        )

    def make_words():
        return ["".join(rng.choices("abcdef", k=2)) for _ in range(2)]

    rows = [
        make_log_record(i, message=render(template, make_words()))
        for i, template in expected.items()
    ]
    rows += awkward["log_records"]
    result = collect_dicts(
        log_template_mining(spark, write_tables(tmp_path, log_records=rows))
    )
    messages = {row["record_id"]: row["message"] for row in rows}
    assert sorted(row["record_id"] for row in result) == sorted(messages)
    for row in result:
        template, message = row["template"], messages[row["record_id"]]
        assert template == expected.get(row["record_id"], template)
        if message is None:
            assert template is None
        else:
            assert render(template, json.loads(row["parameters"])) == message


def test_forecast_is_comparable_to_hourly_mean_baseline_without_leakage(
    spark, tmp_path
):
    rng = Random(2)
    counts = [rng.randrange(5) + 30 * (8 <= hour % 24 < 18) for hour in range(14 * 24)]
    rows = [
        make_log_record(hour * 100 + minute, at(hours=hour, minutes=minute), level=None)
        for hour, count in enumerate(counts)
        for minute in range(count)
    ]
    train_rows = [row for row in rows if row["ts"] < SECOND_WEEK]
    full_result, train_only_result = (
        collect_sorted_tuples(
            log_volume_forecast(spark, write_tables(tmp_path / name, log_records=logs))
        )
        for name, logs in (("whole", rows + rows[::9]), ("blind", train_rows))
    )
    assert [row[:2] for row in full_result] == [
        (at(hours=n), counts[n]) for n in range(168, 336)
    ]
    assert [row[2] for row in full_result] == [row[2] for row in train_only_result]
    mae = fmean(abs(actual - forecast) for _, actual, forecast in full_result)
    baseline_mae = fmean(
        abs(counts[n] - fmean(counts[n % 24 : 168 : 24])) for n in range(168, 336)
    )
    assert mae <= 1.15 * baseline_mae


def area_under_curve(labeled_scores):
    positives = [score for failed, score in labeled_scores if failed]
    negatives = [score for failed, score in labeled_scores if not failed]
    return fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def test_failure_risk_ranks_held_out_runs_using_only_early_batches(spark, tmp_path):
    rng = Random(3)
    loads = {f"run {i}": rng.uniform(0.2, 1.8) for i in range(600)}
    starts = [make_run_start(run_id) for run_id in loads]
    ends = [
        make_run_end(
            run_id,
            at(days=rng.choice([1, 9])),
            exception_text="timeout" if rng.gauss(load, 0.3) > 1.1 else None,
        )
        for run_id, load in loads.items()
    ]

    def make_batch(run_id, batch_id, load):
        return progress(
            run_id, batch_id, input_rows_per_second=load, processed_rows_per_second=1.0
        )

    early_batches = [
        make_batch(run_id, batch_id, rng.choice([load] * 9 + [None, float("nan")]))
        for run_id, load in loads.items()
        for batch_id in range(3)
    ]
    held_out = [end for end in ends if end["seen_at"] >= SECOND_WEEK]
    leaky_batches = [
        make_batch(end["run_id"], 3, 4.0) for end in held_out if end["exception_text"]
    ]
    relabeled_ends = [
        end | {"exception_text": None} if end in held_out else end for end in ends
    ]

    def predict(name, batches, run_ends):
        tables = {"run_starts": starts, "query_progress": batches, "run_ends": run_ends}
        return run_failure_prediction(spark, write_tables(tmp_path / name, **tables))

    risks = collect_sorted_tuples(predict("plain", early_batches, ends))
    assert {row[0] for row in risks} == {end["run_id"] for end in held_out}
    oracle_auc = area_under_curve(
        [(failed, loads[run_id]) for run_id, failed, _ in risks]
    )
    assert area_under_curve([row[1:] for row in risks]) >= oracle_auc - 0.03
    perturbed_df = predict("tempting", early_batches + leaky_batches, relabeled_ends)
    assert_same_rows(
        perturbed_df.drop("failed"), [(run_id, risk) for run_id, _, risk in risks]
    )


def test_failure_risk_is_valid_probability_for_edge_case_runs(spark, awkward_dir):
    risks = [
        row["risk"] for row in collect_dicts(run_failure_prediction(spark, awkward_dir))
    ]
    assert risks and all(0 <= risk <= 1 for risk in risks)


def sum_squared_errors(clusters):
    return sum(
        dist(point, centroid(cluster)) ** 2 for cluster in clusters for point in cluster
    )


def centroid(points):
    return tuple(map(fmean, zip(*points, strict=True)))


WORKLOADS = {
    "cloud": [
        divmod(pair, 5_000) for pair in Random(4).sample(range(5_001, 25_000_000), 200)
    ],
    "one size": [(10, 2**power) for power in range(20)] * 3,
    "mostly equal": [(10, 10)] * 60 + [(11, 10), (12, 10), (900, 900)],
    "two points": [(1, 5), (1, 5), (7, 5)],
}


@pytest.mark.parametrize("workloads", WORKLOADS.values(), ids=WORKLOADS)
def test_workload_clusters_converge_with_low_squared_error(spark, tmp_path, workloads):
    rows = [
        progress(
            f"run {n}", 0, query_id=f"query {n}", num_input_rows=size, batch_duration=ms
        )
        for n, (size, ms) in enumerate([*workloads, (0, 5), (5, 0)])
    ]
    data_dir = write_tables(tmp_path, query_progress=rows + rows[:3])
    clusters, centroids = defaultdict(list), {}
    for _, *point, cluster_id, x, y in collect_sorted_tuples(
        query_workload_clusters(spark, data_dir)
    ):
        clusters[cluster_id].append(tuple(point))
        centroids[cluster_id] = (x, y)
    points = sorted(point for members in clusters.values() for point in members)
    assert points == [
        pytest.approx((log(size), log(ms))) for size, ms in sorted(workloads)
    ]
    assert sorted(centroids, key=centroids.get) == [1, 2, 3, 4][: len(set(workloads))]
    assigned_to_nearest = []
    for cluster_id, members in clusters.items():
        assert centroids[cluster_id] == pytest.approx(centroid(members))
        for point in members:
            min_distance = min(dist(point, centre) for centre in centroids.values())
            assigned_to_nearest.append(
                dist(point, centroids[cluster_id]) <= min_distance
            )
    assert fmean(assigned_to_nearest) >= 0.98
    quartiles = [
        points[len(points) * n // 4 : len(points) * (n + 1) // 4] for n in range(4)
    ]
    assert (
        sum_squared_errors(clusters.values())
        <= 1.25 * sum_squared_errors(quartiles) + 1e-9
    )


def test_rare_signal_outranks_signal_common_in_healthy_runs(spark, tmp_path):
    def make_end(run_id, hour, exception_text=None):
        return make_run_end(
            run_id, at(hours=hour), query_id=run_id, exception_text=exception_text
        )

    ends = [
        *(make_end(f"healthy {hour}", hour) for hour in range(10, 20)),
        *(
            make_end(name, hour, "x")
            for name, hour in (("writer", 1), ("reader", 1.1), ("hot", 3))
        ),
        *(make_end("slow", 4, "x"), make_end("puzzle", 30, "x")),
        make_end("evolving", 5, "UnknownFieldException"),
    ]
    rates = {"input_rows_per_second": 9.0, "processed_rows_per_second": 1.0}
    data_dir = write_tables(
        tmp_path,
        run_ends=ends + ends[-3:],
        app_sessions=[{"session_id": 1, "computer": "host"}],
        counter_samples=[
            make_cpu_sample(1, at(hours=2.9), 99.0),
            make_cpu_sample(2, at(hours=4.1), 99.0),
        ],
        log_records=[
            make_log_record(hour, at(hours=hour - 0.1), level="warning")
            for hour in range(20)
        ],
        query_progress=[
            progress(
                "writer", 0, query_id="writer", sink={"description": "Sink[/lake/x]"}
            ),
            progress(
                "reader",
                0,
                query_id="reader",
                sources=[{"description": "Files[/lake/x]"}],
            ),
            progress("slow", 0, at(hours=3.9), query_id="slow", **rates),
        ],
    )
    ranking_df = failure_cause_ranking(spark, data_dir).select(
        "run_id", "cause_rank", "cause"
    )
    assert collect_sorted_tuples(ranking_df) == [
        *(("hot", 1, "host_overload"), ("hot", 2, "log_warnings")),
        ("puzzle", 1, "unexplained"),
        *(("reader", 1, "upstream_failure"), ("reader", 2, "log_warnings")),
        *(("slow", 1, "backlog"), ("slow", 2, "log_warnings")),
        ("writer", 1, "log_warnings"),
    ]


def test_each_edge_case_failure_has_one_top_ranked_cause(spark, awkward_dir, awkward):
    failed_runs = [
        (end["run_id"],)
        for end in plain.deduplicate(awkward["run_ends"], "run_id")
        if end["exception_text"] is not None
        and "UnknownField" not in end["exception_text"]
    ]
    top_causes_df = failure_cause_ranking(spark, awkward_dir).filter("cause_rank = 1")
    assert_same_rows(top_causes_df.select("run_id"), failed_runs)
