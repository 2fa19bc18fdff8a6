"""Atomic commits on a plain file system.

Spark writes each output to a new folder. The output becomes visible once a numbered commit file references that
folder, and the highest-numbered commit is the current version. As a result, readers never see partial writes, an
aborted job has no effect, and a plan recomputed after executor loss reads the same files as before.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from lendscope.errors import WriteConflictError
from lendscope.sources.files import FileSystem

VERSION_LOG_FOLDER = "_versions"
# Retain a replaced folder for this many further replacements so that in-flight readers can finish.
RETAINED_REPLACEMENTS = 3


@dataclass(frozen=True)
class Version:
    """A committed snapshot. Version 0 means nothing has been committed yet."""

    number: int = 0
    folders: tuple[str, ...] = ()
    details: dict[str, Any] = field(default_factory=dict)


class VersionLog:
    """The log of versions committed under ``root``.

    Replaced folders are deleted only if this instance created them. Output from earlier runs is never touched.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grace_replacements: int = RETAINED_REPLACEMENTS,
    ):
        self.files = FileSystem(spark, root)
        self.root = root.rstrip("/")
        self._grace_replacements = grace_replacements
        self._newest_seen = 0
        self._replaced: deque[set[str]] = deque()

    def new_folder(self) -> str:
        """Return an output path for the next version, named so that folders sort in version order."""
        return self.files.new_name(self.root, f"{self._newest_seen + 1:010d}")

    def current(self) -> Version:
        # Version numbers are contiguous, so an exponential search finds the latest without listing the whole log.
        number, step = self._newest_seen, 1
        while step:
            if self.files.exists(self._note_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._newest_seen = number
        return self.version(number)

    def version(self, number: int) -> Version:
        if number == 0:
            return Version()
        commit = json.loads(self.files.read_text(self._note_path(number)))
        folders = tuple(
            name if "/" in name else f"{self.root}/{name}" for name in commit["folders"]
        )
        return Version(number, folders, commit["details"])

    def publish(
        self,
        previous: Version,
        folders: Sequence[str],
        details: dict[str, Any] | None = None,
    ) -> None:
        """Commit ``folders`` as the next version, failing if another writer has committed since ``previous``."""
        commit = {
            "folders": [folder.removeprefix(f"{self.root}/") for folder in folders],
            "details": details or {},
        }
        if not self.files.create_text(
            self._note_path(previous.number + 1), json.dumps(commit, indent=2)
        ):
            raise WriteConflictError(
                f"Another job wrote to {self.root} at the same time."
            )
        if replaced := set(previous.folders) - set(folders):
            self._replaced.append(replaced)
        if len(self._replaced) > self._grace_replacements:
            for folder in self._replaced.popleft():
                self.files.discard(folder)

    def unused_folders(self) -> list[str]:
        """List folders the current version does not reference: replaced data and aborted or in-progress writes."""
        all_folders = self.files.matching(f"{self.root}/[0-9]*-*")
        return sorted(
            set(all_folders) - set(map(self.files.absolute, self.current().folders))
        )

    def _note_path(self, number: int) -> str:
        return f"{self.root}/{VERSION_LOG_FOLDER}/{number:010d}.json"
