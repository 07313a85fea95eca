"""The metadata logs in which Spark's file sources and sinks list each micro-batch's files."""

import json
import re
from collections.abc import Callable, Iterator
from itertools import takewhile
from urllib.parse import unquote

from streamgauge.storage.files import Location

_COMPACT_SUFFIX = ".compact"


class FileLog:
    """A metadata log snapshot: one file per batch, with periodic cumulative `.compact` files."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._names = {
            int(name.removesuffix(_COMPACT_SUFFIX)): name for name in folder.names()
        }
        self.last_batch = max(self._names, default=-1)

    def latest_paths(self, is_new: Callable[[dict], bool]) -> list[str]:
        """Return glob-escaped paths, newest first, stopping at the first entry that fails `is_new`.

        Each entry has a `path`; entries in a source log also have a `batchId`.
        """
        paths = (
            unquote(entry["path"])
            for entry in takewhile(is_new, self._entries_backwards())
        )
        return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]

    def _entries_backwards(self) -> Iterator[dict]:
        for batch_id in range(self.last_batch, -1, -1):
            lines = (self._folder / self._names[batch_id]).lines_backwards()
            yield from (json.loads(line) for line in lines if line.startswith("{"))
            if self._names[batch_id].endswith(_COMPACT_SUFFIX):
                return
