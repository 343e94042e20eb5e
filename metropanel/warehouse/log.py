"""An append-only log of numbered JSON records, where the latest record holds the current state."""

import bisect
import json

from metropanel.files import HadoopFileSystem


class RecordLog:
    """A log for state that must change atomically. Records are numbered from 1 and never modified or deleted."""

    def __init__(self, fs: HadoopFileSystem, folder: str):
        self._files = fs
        self._folder = folder

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest ``(version, record)``, or ``(0, None)`` if the log is empty.

        Exponential search keeps the number of file lookups small, even for a long log.
        """
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        version = bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._is_free
        )
        return version, (
            json.loads(self._files.read_text(self._path(version))) if version else None
        )

    def write(self, version: int, record: dict) -> None:
        """Write a record. Raises ``FileExistsError`` if another writer has already written ``version``."""
        self._files.create_text(self._path(version), json.dumps(record))

    def append(self, record: dict) -> None:
        """Write a record as the next version."""
        self.write(self.latest()[0] + 1, record)

    def _is_free(self, version: int) -> bool:
        return not self._files.exists(self._path(version))

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
