"""Versioned JSON documents stored in a folder, where the highest version is current."""

import json
from bisect import bisect_left
from typing import Any

from streamgauge.storage.files import Location


class VersionHistory:
    """Append-only version history of a small document, starting at version 1."""

    def __init__(self, folder: Location):
        self.folder = folder

    def latest_version(self) -> int:
        """Return the latest version, or 0 if there is none.

        A stream adds a version per batch, so this uses exponential search to avoid listing files.
        """
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda version: not self._file(version).exists(),
        )
        return first_missing - 1

    def read(self, version: int) -> Any:
        """Read the document at the given version."""
        return json.loads(self._file(version).read_text())

    def publish(self, version: int, document: Any) -> None:
        """Commit the next version. Raises `FileExistsError` if another writer already did."""
        self._file(version).publish_text(json.dumps(document))

    def _file(self, version: int) -> Location:
        return self.folder / f"{version:010d}.json"
