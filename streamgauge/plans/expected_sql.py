"""Load the DuckDB reference SQL that computes a job's expected result independently of Spark."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

_SHORTHAND_CALL = re.compile(r"\$(\w+)\(")


def load_expected_sql(job: Callable) -> str | None:
    """Load the query from `<job name>.sql` next to the job's module, or return None if missing."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        expand_shorthands(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def expand_shorthands(sql: str) -> str:
    """Inline the macros from `shorthands.sql`, so that the query depends only on the tables."""
    while call := _SHORTHAND_CALL.search(sql):
        end, depth = call.end(), 1
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[end], 0)
            end += 1
        argument = sql[call.end() : end - 1]
        operand = argument if argument.isidentifier() else f"({argument})"
        sql = (
            sql[: call.start()]
            + _load_shorthands()[call[1]].replace("@x", operand)
            + sql[end:]
        )
    return sql


@cache
def _load_shorthands() -> dict[str, str]:
    text = Path(__file__).with_name("shorthands.sql").read_text(encoding="utf-8")
    sections = (section.partition("\n") for section in text.split("\n-- $")[1:])
    return {
        name: re.sub(r"(?m)^--.*\n", "", body).strip() for name, _, body in sections
    }
