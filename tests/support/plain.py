"""Pure-Python reference parsers for JSON, numbers and timestamps, used to verify Spark results."""

import json
import math
import re
from datetime import UTC, datetime


def try_parse_json(json_str):
    """Parse a JSON string, returning None unless it is exactly one valid document."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(json_str, parse_constant=reject_constant)
    except ValueError:
        return None


def parse_json_objects(lines):
    """Parse each line's body and return only the JSON objects."""
    return [
        parsed
        for line in lines
        if isinstance(parsed := try_parse_json(line["body"]), dict)
    ]


def text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def bigint(value):
    if (
        re.fullmatch(r"-?(0|[1-9][0-9]*)", text(value) or "")
        and -(2**63) <= int(value) < 2**63
    ):
        return int(value)
    return None


def double(value):
    is_number = re.fullmatch(
        r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", text(value) or ""
    )
    return float(value) if is_number and math.isfinite(float(text(value))) else None


def timestamp(value):
    pattern = (
        r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
    )
    if not re.fullmatch(pattern, text(value) or "", re.ASCII):
        return None
    try:
        parsed = datetime.fromisoformat(value)
    except ValueError:
        return None
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def is_error(record):
    return (record["level"] or "").strip(" ").lower() in ("error", "exception")


def deduplicate(rows, *key_columns):
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )
