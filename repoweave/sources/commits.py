"""Atomic writes on a plain file system, backed by a commit log.

Each write goes to a new ``commit=N`` directory and becomes visible once its marker file exists in ``_commits``.
An interrupted write leaves a directory without a marker, which readers ignore and writers skip.
Nothing is overwritten or deleted. Concurrent writers are not supported.

Markers are grouped into pages, so reads and writes list only recent markers regardless of the log's length.
"""

import json
import re
from collections.abc import Callable
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from repoweave.sources.folders import Folder

_MARKERS_PER_PAGE = 256


class Commit(NamedTuple):
    """A completed write."""

    number: int
    action: str
    path: str


class CommitLog:
    """The log of completed writes under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self._data = Folder(spark, path)
        self._markers = Folder(spark, f"{self._data.path}/_commits")

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first: the latest 'replace' and everything after it."""
        active_commits = []
        for page in sorted(map(int, self._markers.names()), reverse=True):
            markers = filter(
                None,
                (
                    re.fullmatch(r"(\d+)-(\w+)\.json", name)
                    for name in self._page(page).names()
                ),
            )
            for commit in sorted(
                (self._commit(int(marker[1]), marker[2]) for marker in markers),
                reverse=True,
            ):
                active_commits.insert(0, commit)
                if commit.action == "replace":
                    return active_commits
        return active_commits

    def latest(self) -> Commit:
        """Return the latest commit, or raise ``FileNotFoundError`` if there is none."""
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"nothing has been written to {self._data.path}")
        return commits[-1]

    def notes(self) -> dict[str, Any]:
        """Return the accumulated commit metadata, with the latest value for each key."""
        commits = self.commits()
        return (
            json.loads(
                self._page(commits[-1].number).read_text(_marker_filename(commits[-1]))
            )
            if commits
            else {}
        )

    def commit(
        self, action: str, write_fn: Callable[[str], None], **metadata: Any
    ) -> None:
        """Call ``write_fn`` with a new directory path, then atomically commit its data and the metadata."""
        numbers = count(
            max((commit.number for commit in self.commits()), default=0) + 1
        )
        commit = self._commit(
            next(
                number for number in numbers if not self._data.holds(f"commit={number}")
            ),
            action,
        )
        write_fn(commit.path)
        self._page(commit.number).publish_text(
            _marker_filename(commit), json.dumps(self.notes() | metadata)
        )

    def _page(self, number: int) -> Folder:
        return Folder(
            self._markers.spark,
            f"{self._markers.path}/{number - number % _MARKERS_PER_PAGE}",
        )

    def _commit(self, number: int, action: str) -> Commit:
        return Commit(number, action, f"{self._data.path}/commit={number}")


def _marker_filename(commit: Commit) -> str:
    return f"{commit.number}-{commit.action}.json"
