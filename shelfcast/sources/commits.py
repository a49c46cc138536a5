"""Commit log for frequently written tables."""

import json

from shelfcast.sources.folders import Folder


class CommitLog:
    """A log of small JSON records, numbered consecutively from 1 and committed by marker files.

    The latest commit is found by binary search, so the folder is never listed. Assumes a single
    writer at a time.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._known = 0

    def count(self) -> int:
        """Return the latest committed version number, or 0 if the log is empty."""
        stride = 1
        while self._exists(self._known + stride):
            self._known += stride
            stride *= 2
        while stride := stride // 2:
            if self._exists(self._known + stride):
                self._known += stride
        return self._known

    def get(self, version: int) -> dict:
        """Return the commit record for `version`."""
        return json.loads((self._folder / f"{version:08d}.json").read_text())

    def latest(self) -> dict | None:
        """Return the latest commit record, or None if the log is empty."""
        version = self.count()
        return self.get(version) if version else None

    def add(self, record: dict) -> None:
        """Commit `record` as the next version."""
        version = self.count() + 1
        (self._folder / f"{version:08d}.json").write_text(json.dumps(record))
        self._folder.add_marker(f"{version:08d}.done")

    def _exists(self, version: int) -> bool:
        return (self._folder / f"{version:08d}.done").exists()
