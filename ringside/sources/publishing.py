"""Table commit protocol: staged files are moved into the table, and the files they replace are moved out.

All moves are recorded in a write-ahead journal before any is applied. If a job fails mid-commit, the next reader
or writer completes the remaining moves, which makes the commit atomic.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, suppress
from threading import RLock
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ringside.errors import ConcurrentWriteError
from ringside.sources.files import FileSystemClient, unique_folder_name

Listing = TypeVar("Listing")


@contextmanager
def noticing_conflicts() -> Iterator[None]:
    """Raise `ConcurrentWriteError` on Spark file-not-found errors, which occur when another job replaces a file."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if "FILE_NOT_EXIST" in str(error) or "PATH_NOT_FOUND" in str(error):
            raise ConcurrentWriteError(
                "a file was replaced or removed while it was being read"
            ) from error
        raise


class Publisher:
    """Commits files to `<location>/data`. Replaced files from other writers are archived in `<location>.replaced`."""

    def __init__(self, files: FileSystemClient, location: str):
        self.data = f"{location}/data"
        self._files = files
        self._location = location
        self._note = f"{location}/publishing.json"
        self._signature = uuid.uuid4().hex[:12]
        self._lock = RLock()

    def changed_at(self) -> int | None:
        """Return the last commit time in epoch milliseconds. Writing the journal updates the directory's mtime."""
        return (
            self._files.modified_at(self._location)
            if self._files.exists(self._location)
            else None
        )

    def between_changes(self, read_snapshot: Callable[[], Listing]) -> Listing:
        """Return the result of `read_snapshot`, retrying until it runs without a concurrent commit."""
        with self._lock:
            while True:
                last_commit_time = self.changed_at()
                self._finish_noted()
                try:
                    snapshot = read_snapshot()
                except (Py4JJavaError, PySparkException):
                    if self.changed_at() == last_commit_time:
                        raise
                if self.changed_at() == last_commit_time:
                    return snapshot

    def new_draft(self) -> str:
        return f"{self._location}/drafts/{unique_folder_name()}"

    def publish(
        self, staging_dir: str, replaced_files: Collection[str] = ()
    ) -> list[str]:
        """Commit the files in `staging_dir` in place of `replaced_files`, and return their new paths."""
        archive_dir = f"{self._location}.replaced/{posixpath.basename(staging_dir)}"
        writer_prefix = f"/part-{self._signature}-"
        staged_files = self._files.walk(staging_dir)
        moves = {
            "out": {
                file: archive_dir + file.removeprefix(self.data)
                for file in replaced_files
            },
            "in": {
                file: self.data
                + file.removeprefix(staging_dir).replace("/part-", writer_prefix)
                for file in staged_files
            },
            "done": {self._note: f"{staging_dir}/published.json"},
        }
        with self._lock:
            while not self._noted(moves):
                self._finish_noted()
            committed = self._carry_out(moves)
        self._files.delete(staging_dir)
        if not committed:
            raise ConcurrentWriteError(f"{self._location} was rewritten by another job")
        owned_files = [file for file in moves["out"].values() if writer_prefix in file]
        for path in (
            [archive_dir]
            if owned_files and len(owned_files) == len(replaced_files)
            else owned_files
        ):
            self._files.delete(path)
        return list(moves["in"].values())

    def _noted(self, moves: dict) -> bool:
        with suppress(FileExistsError):
            self._files.write_json(self._note, moves)
            return True
        return False

    def _finish_noted(self) -> None:
        if self._files.exists(self._note):
            self._unless_gone(
                self._note, lambda: self._carry_out(self._files.read_json(self._note))
            )

    def _carry_out(self, moves: dict) -> bool:
        """Apply the remaining moves, or abort if another commit has removed a file that this one replaces."""
        exists = self._files.exists
        can_commit = all(
            exists(source) or exists(target) for source, target in moves["out"].items()
        )
        for step in ("out", "in", "done") if can_commit else ("done",):
            for source, target in moves[step].items():
                if exists(source) and not exists(target):
                    self._files.make_folder(posixpath.dirname(target))
                    self._unless_gone(
                        source,
                        lambda source=source, target=target: self._files.move(
                            source, target
                        ),
                    )
        return can_commit

    def _unless_gone(self, path: str, action: Callable[[], object]) -> None:
        """Run `action`, ignoring I/O errors if `path` is missing: another process may be completing the same commit."""
        try:
            action()
        except (OSError, Py4JJavaError):
            if self._files.exists(path):
                raise
