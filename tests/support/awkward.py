"""Small edge-case tables with many nulls, duplicates, ties, boundary times and malformed text.

All data is synthetic, including the corrupt lines and the user names.
"""

import json
from datetime import timedelta
from math import inf, nan
from random import Random

from streamgauge.operators.records import AUDIT_STREAM
from tests.support.rows import at, make_rule_column

MALFORMED_JSON = [
    *(
        "",
        "   ",
        "\t",
        "null",
        "7",
        '"text"',
        "[1, 2]",
        "[{}, null]",
        "[[{}]]",
        "not json",
    ),
    *('{"a": 1', '{"a": 1} x', '{"a": 1}{"a": 2}', "{}, {}", '{"a": 1,}', "{'a': 1}"),
    *('{"a": NaN}', '{"a": 01}', '[{"a": 1}', '[{"a": 1}] []'),
]
TIMESTAMP_STRINGS = [
    *("2025-03-04 10:00:00", "2025-03-04T10:00:00Z", "2025-03-04T12:00:00+02:00"),
    *(
        "2025-03-09 02:30:00",
        "2025-03-11T23:59:59.999999-08:00",
        "1969-12-31 23:59:59.5",
    ),
]
INVALID_TIMESTAMP_STRINGS = [
    *(None, "", "2025", "2025-03-04", "2025-02-30 10:00:00", "2025-03-04 24:00:00"),
    *(" 2025-03-04 10:00:00", "2025-03-04 10:00:00\n", "2025-03-04 10:00:00.1234567"),
    *("2025-03-04 10:00:00ZZ", "03/04/2025, 10:00:00", "14/03/2025, 10:00:00"),
]
NUMERIC_STRINGS = ["0", "7", "-3", "12", "2.0", "1.5", "1e2"]
INVALID_NUMERIC_STRINGS = [
    None,
    "",
    "NaN",
    "Infinity",
    " 7",
    "7\n",
    "+7",
    "007",
    "1,5",
    "1e999",
    "٣",
]
TEXTS = [
    None,
    "",
    " ",
    "card",
    "Card ",
    'say "hi" ',
    "back\\",
    "100%s",
    "a\nb",
    "żółw 🐢",
    "{}",
]
MIXED_TYPE_VALUES = [
    *(1, 2, -4, 2.0, 12.75, 2**63, True, [], [1, "a", None], {}, {"k": 'v" '}),
    *NUMERIC_STRINGS,
    *INVALID_NUMERIC_STRINGS,
]
NAMES = [None, "", "orders", "Orders", "50%d 'off'"]
LEVELS = [
    None,
    "",
    "info",
    " Debug",
    "Warning ",
    "error",
    " ERROR ",
    "exception",
    "error\n",
]
COMPUTERS = [None, "host-a", "host-a", "HOST-A", ""]
EXCEPTIONS = [
    *(
        None,
        None,
        "",
        "x.Timeout: slow\n\tat x.Read.run(Read.scala:1)",
        "unknownfieldexception",
    ),
    "x.Aborted: gave up\nCaused by: x.UnknownFieldException: tip\n\tat x.Infer.run(Infer.scala:2)",
]
STACK_TRACES = [
    *(None, "", "no frame", '\tFile "/jobs/tab.py", line 1, in skipped'),
    '  File "/jobs/a.py", line 7, in load\n    x()\n  File "/jobs/b c.py", line 9, in <module>\n',
    'Traceback:\nFile "/jobs/a.py", line 8, in load',
]
MESSAGES = [
    *(None, "", "ok", "ok", "took 1.5.2 s\t in  0123456789abcdef\nsecond line 7"),
    *(
        "run 3F82B807-296E-42DB-A914-1FD99682B3C9 of 12",
        "<*> is no placeholder",
        "длина ٣ 🐢",
    ),
    '{"custom_dimensions": {"n": 1.5, "s": "2", "notebook_name": "x", "o": {"a": [1, "b"]}}}',
    *('{"custom_dimensions": {"gone": null, "": true}}', '{"custom_dimensions": "{}"}'),
    '{"custom_dimensions": {"cut": 1}',
]
DIMENSIONS = {
    "notebook_name": [None, "load", "load", "load", "Load"],
    "taxidata_ingestion_status": ["success", "Success"],
    "read_data_files_error": ["true", "false"],
    "dataframe_display_error": ["true", None],
    "notebook_cell_execution": ["", None],
}
DESCRIPTIONS = [
    *(f"FileSink[/lake/{number}]" for number in range(24)),
    *(
        None,
        "Console",
        "Kafka[topic]",
        "Odd[/lake/[x]]",
        "Open[/lake/1",
        "Late[/lake/1]\n",
    ),
]


def generate_edge_case_tables(seed):
    """Generate rows for all tables. Key uniqueness and duplicates match exporter guarantees."""
    rng = _RandomDataGenerator(seed)
    starts, progress, ends = _generate_query_events(rng)
    tables = {
        "trip_lines": _generate_trip_lines(rng),
        "rate_ticks": [
            {"value": value, "ts": at(), "batch_no": rng.choice([-1, 2, 10, 10])}
            for value in range(-5, 40)
        ],
        "app_sessions": _generate_sessions(rng),
        "run_starts": rng.with_copies(starts),
        "query_progress": rng.with_copies(progress),
        "run_ends": rng.with_copies(ends),
        "event_log_lines": _generate_event_log_lines(rng),
        "log_records": rng.with_copies(_generate_log_records(rng)),
        "counter_samples": rng.with_copies(_generate_counter_samples(rng)),
        "counter_files": _generate_counter_files(rng),
        "metric_uploads": rng.with_copies(_generate_uploads(rng, progress)),
        "rule_columns": [
            make_rule_column(AUDIT_STREAM, "TimeGenerated", "timestamp", 1),
            make_rule_column(AUDIT_STREAM, "LastRecordsCount", "bigint", 2),
            make_rule_column(AUDIT_STREAM, "JobId", "string", 5, at(days=7)),
            make_rule_column("a/b c", "Share", "double", 2, at(days=5)),
            make_rule_column("a/b c", "share", "guid", 1, at(days=5)),
            make_rule_column("a/b c", "row_no", "bigint", 3, at(days=7)),
            make_rule_column("a/b c", "x.y`", "bigint", 4, at(days=7)),
            make_rule_column("Unused", "Remark", "string", 1),
        ],
    }
    tables["event_log_lines"] += _generate_job_lines(rng)
    tables["log_records"] += rng.with_copies(_generate_search_and_metric_records(rng))
    return tables


class _RandomDataGenerator(Random):
    def moment(self, days=(0, 5, 7, 7, 10, 11), minutes=40):
        """Return a timestamp within a microsecond of a whole minute, near midnight job cutoffs."""
        offset = self.choice([0, 0, 0, 1, -1])
        minute = self.randint(-minutes, minutes)
        return at(days=self.choice(days), minutes=minute, microseconds=offset)

    def exported(self, ts):
        return ts + timedelta(minutes=self.choice([-1, 0, 0, 10, 40, 9_000]))

    def mostly(self, default, alternatives):
        return default if self.random() < 0.8 else self.choice(alternatives)

    def fields(self, options, share=0.8):
        """Sample each field with probability `share` and assign it one of its candidate values."""
        return {
            name: self.choice(values)
            for name, values in options.items()
            if self.random() < share
        }

    def as_json(self, value, **dumps_kwargs):
        text = json.dumps(value, ensure_ascii=self.random() < 0.5, **dumps_kwargs)
        return (
            text
            if self.random() < 0.9
            else self.choice([*MALFORMED_JSON, "{}", "[]", text[:-1]])
        )

    def with_copies(self, rows):
        all_rows = (
            rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
        )
        return self.sample(all_rows, len(all_rows))


def _generate_trip_lines(rng):
    timestamps = [*TIMESTAMP_STRINGS * 8, *INVALID_TIMESTAMP_STRINGS, 1741082400]
    base_fields = {
        "vendor_id": [1, "1", None, 1.0],
        "tpep_pickup_datetime": timestamps,
        "tpep_dropoff_datetime": timestamps,
        "pickup_zone": [7] * 40 + MIXED_TYPE_VALUES,
        "payment_type": TEXTS + MIXED_TYPE_VALUES,
        "total_amount": MIXED_TYPE_VALUES,
    }
    drift_fields = {
        "Total_Amount": [1, 2],
        "line_id": ["own"],
        "odd.name `": [True, None, ""],
        "airport_fee": [1, 1.25],
        "congestion_surcharge": MIXED_TYPE_VALUES,
        "meter": [
            {"firmware": "v1", "signal": "3"},
            {"firmware": 2, "chip": {"id": None}},
            {},
        ],
        "mixed": [{"inner": 1}, "text"],
        "toll_gates": [[], [{"id": 1}]],
    }
    lines = []
    for line_id in range(240):
        landed_at = rng.moment(days=(0, 7, 11))
        in_drift_period = landed_at >= at(days=7)
        trip = rng.fields(base_fields) | rng.fields(
            drift_fields, share=0.3 * in_drift_period
        )
        body = rng.as_json(trip) if in_drift_period else json.dumps(trip)
        if in_drift_period and lines and rng.random() < 0.3:
            body = rng.choice(lines)["body"]
        file_path = f"/landing/{landed_at.day}/part {rng.randrange(9)}é.json"
        lines.append(
            {
                "line_id": line_id,
                "file_path": file_path,
                "landed_at": landed_at,
                "body": body,
            }
        )
    return lines


def _generate_sessions(rng):
    users = ["ann.b", "Ann_B", "ann b", "añn🐢", "a_n_", "", "ann.b", "ann.b"]
    return [
        {
            "session_id": session_id,
            "user_name": user_name,
            "notebook_name": rng.choice(NAMES),
            "computer": COMPUTERS[session_id % len(COMPUTERS)],
            "cluster_feature": rng.choice([None, "Fast", "fast", "fast ", "unknown"]),
            "started_at": at(),
        }
        for session_id, user_name in enumerate(users)
    ]


def _generate_query_events(rng):
    starts, progress, ends = [], [], []
    for run_index in range(70):
        run = {
            "run_id": f"run-{run_index}",
            "query_id": rng.choice(["busy", f"query-{rng.randrange(20)}"]),
            "session_id": rng.choice([0, 1, 1, 2, 3, 99]),
        }
        started_at = rng.moment(days=(5, 7, 7, 10))
        query_name = rng.choice(NAMES)
        if rng.random() < 0.9:
            starts.append({**run, "query_name": query_name, "ts": started_at})
        if rng.random() < 0.85:
            ended_at = started_at + timedelta(
                minutes=rng.choice([-1, 0, 1, 5, 10, 130])
            )
            failure = rng.fields(
                {"exception_text": EXCEPTIONS, "error_class": TEXTS}, share=1
            )
            ends.append({**run, **failure, "seen_at": ended_at})
        progress += _generate_batch_progress(
            rng, {**run, "query_name": query_name}, started_at
        )
    return starts, progress, ends


def _generate_batch_progress(rng, run, started_at):
    first_batch_id = rng.choice([-2, 0, 0, 5, 16_380, 10**12])
    num_batches = rng.choice([0, 1, 4, 16])
    source_descriptions = rng.sample(DESCRIPTIONS, rng.randint(1, 2))
    sink_description = rng.choice(DESCRIPTIONS)
    edge_case_rates = [None, nan, inf, 0.0, 5.0]
    phase_durations = dict.fromkeys(
        ["triggerExecution", "addBatch", "AddBatch", ""], [None, 0, 5, 5, 70]
    )
    metric_fields = dict.fromkeys(
        ["cnt", "avg_value"], NUMERIC_STRINGS * 4 + INVALID_NUMERIC_STRINGS
    )
    for batch_index in (i for i in range(num_batches) if rng.random() < 0.9):
        batch_id, ts = first_batch_id + batch_index, started_at + timedelta(
            seconds=30 * (batch_index // 2 - 1)
        )
        sources = [
            {
                "description": description,
                "start_offset": rng.mostly(str(batch_id), [None, '{"at": 1}']),
                "end_offset": rng.mostly(str(batch_id + 1), [None, '{"at":1}']),
            }
            for description in source_descriptions
        ]
        metrics = {"metric": rng.fields(metric_fields)}
        yield {
            **run,
            "batch_id": batch_id,
            "ts": ts,
            "exported_at": rng.exported(ts),
            "batch_duration": rng.choice([0, 100, 100, 250, 16_383, 16_384, 90_000]),
            "num_input_rows": rng.choice([0, 1, 7, 7, 3_000_000_000]),
            "input_rows_per_second": rng.mostly(rng.uniform(6, 9), edge_case_rates),
            "processed_rows_per_second": rng.mostly(5.0, edge_case_rates),
            "duration_ms": rng.mostly(rng.fields(phase_durations), [None, {}]),
            "sources": rng.mostly(sources, [None, [], [None, *sources]]),
            "sink": rng.mostly(
                {"description": sink_description, "num_output_rows": -1}, [None]
            ),
            "observed_metrics": rng.mostly(
                metrics, [None, {"metric": None}, {"Metric": {}}]
            ),
        }


def _generate_event_log_lines(rng):
    schema_json = json.dumps(
        {"fields": [{"name": "avg"}, {"name": "cnt"}, {"name": "avg"}, {}]}
    )
    metrics = [
        *(
            {"cnt": 3, "avg": None, "Cnt": "4", "word": "NaN"},
            {},
            5,
            {"schema": 1, "values": 2},
        ),
        *(
            {"schema": schema_json, "values": values}
            for values in ("[1.5, 3, 9]", "[1]", "[1,")
        ),
        {"schema": "{", "values": "[1]"},
    ]
    run_fields = {
        "id": ["query", None],
        "runId": [None, *(f"run-{i}" for i in range(25))],
    }
    start_fields = {
        **run_fields,
        "name": NAMES,
        "timestamp": TIMESTAMP_STRINGS * 5 + INVALID_TIMESTAMP_STRINGS,
    }
    progress_fields = {
        **start_fields,
        "batchId": [0, 1, "1", 2, 3, 2.5, None],
        "batchDuration": [10, 999, "20", "slow"],
        "numInputRows": [0, 5, "6", 1.5],
        "processedRowsPerSecond": [1.5, "NaN"],
        "durationMs": [{"addBatch": 4}, {"addBatch": "x"}, []],
        "sources": [
            [{"description": "Files[/in]", "numInputRows": 2}] * 2,
            [{}],
            [],
            [7],
            "none",
        ],
        "sink": [{"description": "Sink[/out]"}, 7],
        "observedMetrics": [
            None,
            *({"metric": metric, "other": {"n": 1}} for metric in metrics),
        ],
    }
    lines = []
    for line_id in rng.sample(range(1_000), 260):
        events = {
            "x.Listener$QueryStartedEvent": rng.fields(start_fields, 0.95),
            "x.Listener$QueryProgressEvent": {
                "progress": rng.fields(progress_fields, 0.95)
            },
            "$QueryProgressEvent": {
                "progress": rng.mostly(rng.fields(progress_fields), [None, "{}"])
            },
            "x.Listener$QueryTerminatedEvent": rng.fields(
                {**run_fields, "exception": EXCEPTIONS, "errorClassOnException": TEXTS}
            ),
            "x.Listener$QueryStartedEvents": {
                "runId": "other",
                "text": "$QueryStartedEvent",
            },
        }
        event_class, event = rng.choice(list(events.items()))
        body = rng.as_json({"Event": event_class, **event})
        body = rng.mostly(body, [body.replace("$", "\\u0024")])
        lines.append({"line_id": line_id, "session_id": rng.randrange(3), "body": body})
    return lines


def _generate_log_records(rng):
    return [
        {
            "record_id": record_id,
            "session_id": rng.choice([None, 0, 1, 1, 1, 2, 99]),
            "ts": (ts := rng.moment(days=(2.25, 5, 7, 7, 7.25, 10), minutes=20)),
            "exported_at": rng.exported(ts),
            "level": rng.choice(LEVELS),
            "message": rng.choice(MESSAGES),
            "dimensions": rng.mostly(rng.fields(DIMENSIONS, 0.5), [None, {}]),
            "exception_type": rng.choice([None, "", "KeyError"]),
            "exception_message": rng.choice(TEXTS),
            "stack": rng.choice(STACK_TRACES),
        }
        for record_id in range(-10, 700)
    ]


def _generate_job_lines(rng):
    timestamps = [
        0,
        5,
        5,
        "7",
        9,
        600_001,
        10**12,
        253_402_300_799_999,
        10**15,
        -1,
        2.5,
        None,
    ]
    fields = {
        "Event": ["SparkListenerJobStart", "SparkListenerJobEnd"] * 4
        + ["SparkListenerJobEnds"],
        "Job ID": [0, 1, "1", 2, 1.5],
        "Submission Time": timestamps,
        "Completion Time": timestamps,
        "Properties": [
            7,
            {},
            *({"runId": f"run-{n}", "description": TEXTS[n]} for n in range(8)),
        ],
    }
    bodies = (rng.as_json(rng.fields(fields, 0.95)) for _ in range(160))
    return [
        {"line_id": line_id, "session_id": rng.randrange(2), "body": body}
        for line_id, body in enumerate(bodies, start=1_000)
    ]


def _generate_search_and_metric_records(rng):
    """Generate log records that match or nearly match saved searches, or contain metrics."""
    phrases = [
        *(None, "SLOW: /lake/trips/2025", "slow lake", "trips", "slowly /lake/trips"),
        *(
            "Größe überschritten!",
            "GRÖSSE ÜBERSCHRITTEN",
            "x.StorageTimeoutError",
            "end_for-wait",
        ),
    ]
    metric_fields = {
        "query_id": ["q", "Q", 7, None],
        "rows": MIXED_TYPE_VALUES,
        "": [0.5, -1],
    }
    return [
        record
        | {"record_id": record_id}
        | {"message": json.dumps({"custom_dimensions": rng.fields(metric_fields)})}
        | rng.fields(
            dict.fromkeys(["message", "exception_type", "stack"], phrases), 0.6
        )
        for record_id, record in enumerate(_generate_log_records(rng)[:120], start=800)
    ]


def _generate_counter_samples(rng):
    context_fields = {
        "instance_name": TEXTS,
        "time_zone": ["Pacific Time"],
        "level": [1],
        "counter_name": [*["cpu_percent"] * 6, "CPU_PERCENT", ""],
        "counter_value": [12.5, 70.0, 70.5, 80.0, 89.5, 90.0, 97.0, 99.5, nan, -inf],
    }
    samples = []
    for sample_id in range(700):
        ts = rng.moment(days=(5, 7, 7, 10), minutes=200)
        iso_timestamp = ts.isoformat(rng.choice("T "))
        samples.append(
            {
                "sample_id": sample_id,
                "sample_time": rng.mostly(iso_timestamp, INVALID_TIMESTAMP_STRINGS),
                "time_generated": rng.mostly(
                    "", [*TIMESTAMP_STRINGS, *INVALID_TIMESTAMP_STRINGS]
                ),
                "computer": rng.choice(COMPUTERS),
                "additional_context": rng.mostly(
                    rng.fields(context_fields, 0.95), [None]
                ),
                "exported_at": rng.exported(ts),
            }
        )
    return samples


def _generate_counter_files(rng):
    timestamps = TIMESTAMP_STRINGS + INVALID_TIMESTAMP_STRINGS
    context_fields = dict.fromkeys(["InstanceName", "TimeZone", "CounterName"], TEXTS)
    context_fields |= dict.fromkeys(
        ["Level", "CounterValue", "level"], MIXED_TYPE_VALUES
    )

    def generate_record():
        contexts = [rng.mostly(rng.fields(context_fields), [None, "{}", 3])]
        return rng.fields(
            {
                "Time": timestamps,
                "TimeGenerated": timestamps,
                "Computer": TEXTS,
                "AdditionalContext": contexts,
            }
        )

    dumps = ([generate_record() for _ in range(rng.randrange(5))] for _ in range(40))
    bodies = [
        rng.as_json(rng.mostly(dump, [generate_record()]), indent=2) for dump in dumps
    ]
    return [
        {"file_id": file_id, "file_path": f"/dumps/{file_id}.json", "body": body}
        for file_id, body in enumerate(bodies + MALFORMED_JSON)
    ]


def _generate_uploads(rng, progress):
    def generate_record():
        batch = rng.choice(progress)
        reported_timestamps = [
            batch["ts"].isoformat(),
            f"{batch['ts']:%m/%d/%Y, %H:%M:%S}",
        ]
        return rng.fields(
            {
                "TimeGenerated": reported_timestamps * 12 + INVALID_TIMESTAMP_STRINGS,
                "JobId": [batch["query_id"]] * 5 + [None, 5],
                "TotalInputRowsCount": [batch["num_input_rows"], 7, "7", 1.5],
                "Application": TEXTS,
                "SeenAt": [*TIMESTAMP_STRINGS, "03/04/2025, 10:00:00", None],
                "Count": [1, 2, None],
                "Ratio": [1, 0.5],
                "Nothing": [None],
                **dict.fromkeys(
                    ["LastRecordsCount", "jobid", "Share", "x.y`"], MIXED_TYPE_VALUES
                ),
            }
        )

    return [
        {
            "upload_id": upload_id,
            "session_id": rng.choice([1, 2, 77]),
            "sent_at": rng.moment(minutes=1),
            "stream_name": rng.choice(
                [*[AUDIT_STREAM] * 3, AUDIT_STREAM.lower(), "a/b c"]
            ),
            "body": rng.as_json([generate_record() for _ in range(rng.randrange(4))]),
        }
        for upload_id in range(120)
    ]
