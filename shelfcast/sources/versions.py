"""Versioned outputs, published atomically so readers never see partial writes.

Each run writes to a new numbered subfolder and adds a completion marker on success. Readers use
the latest completed version. A failed run leaves the last successful output intact, and nothing
is ever overwritten or deleted. Each output assumes a single writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from shelfcast.sources.folders import Folder

_COMPLETION_MARKER = "_COMPLETE"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{8})-(.+)")


@dataclass(frozen=True)
class Version:
    """A single run's output folder, with a writer-supplied label describing its contents."""

    number: int
    label: str
    folder: Folder


@dataclass(frozen=True)
class VersionedFolder:
    """A folder containing the successive versions of one output."""

    root: Folder

    @contextmanager
    def publish(self, label: str) -> Iterator[Folder]:
        """Yield a new output path and commit it as the latest version if the block succeeds."""
        next_number = (
            max((version.number for version in self._attempts()), default=0) + 1
        )
        folder = self.root / f"v{next_number:08d}-{label}"
        yield folder
        folder.add_marker(_COMPLETION_MARKER)

    def newest_first(self) -> Iterator[Version]:
        """Yield completed versions from newest to oldest."""
        for version in reversed(self._attempts()):
            if (version.folder / _COMPLETION_MARKER).exists():
                yield version

    def latest(self) -> Version | None:
        """Return the latest completed version, or None if there is none."""
        return next(self.newest_first(), None)

    def _attempts(self) -> list[Version]:
        return [
            Version(int(match[1]), match[2], folder)
            for folder in self.root.subfolders()
            if (match := _VERSION_NAME_PATTERN.fullmatch(folder.name))
        ]
