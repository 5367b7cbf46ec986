"""Exactly-once commits of batch files to a directory.

Spark replays a micro-batch if the job stopped before its checkpoint was committed. Each batch is
therefore written to a hidden staging directory and marked complete before being moved into place.
A retry resumes moving the staged files instead of writing new ones.
"""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from uuid import uuid4

from tillflow.arrivals import get_landing_folder
from tillflow.paths import SharedPath

_SEALED_MARKER = "_SEALED"
_MOVES_AT_ONCE = 16


class Batch(NamedTuple):
    """Identifies a write across restarts. Batch numbers increase monotonically per writer."""

    writer: str
    number: int = 0

    @classmethod
    def one_off(cls) -> "Batch":
        """Create a batch with a unique writer ID, so it is never treated as a replay."""
        return cls(uuid4().hex)


class BatchFolder:
    """A data directory to which multiple writers can commit batches.

    Set ``by_hour`` to group batches by arrival hour for streaming consumers.
    """

    def __init__(self, root: SharedPath, by_hour: bool = False):
        self.root = root
        self._move = land_files if by_hour else move_files
        self._own_receipts: dict[str, SharedPath] = {}

    def has(self, batch: Batch) -> bool:
        """Return whether the batch has been committed."""
        commit_markers = (self.root / "_batches" / batch.writer / "added").children()
        return any(int(marker.name) >= batch.number for marker in commit_markers)

    def add(
        self,
        batch: Batch,
        write_fn: Callable[[str], None],
        post_move_hook: Callable[[SharedPath], None] | None = None,
    ) -> bool:
        """Stage a batch with ``write_fn`` and commit it, unless it is already committed.

        After the move, ``post_move_hook`` receives the staging directory, which still contains
        its empty partition directories and hidden entries. Returns whether ``write_fn`` was called.
        """
        if self.has(batch):
            return False

        log_dir = self.root / "_batches" / batch.writer
        attempts = (log_dir / "staged").children()
        resumable = [
            attempt
            for attempt in attempts
            if attempt.name.startswith(f"{batch.number}-")
            and (attempt / _SEALED_MARKER).exists()
        ]
        staging_dir = (
            resumable[0]
            if resumable
            else log_dir / "staged" / f"{batch.number}-{uuid4().hex}"
        )
        if not resumable:
            write_fn(staging_dir.path)
            (staging_dir / _SEALED_MARKER).touch()

        self._move(staging_dir, self.root)
        if post_move_hook:
            post_move_hook(staging_dir)
        self._confirm(batch, log_dir / "added" / str(batch.number))
        if not resumable:
            staging_dir.remove()
        return not resumable

    def _confirm(self, batch: Batch, commit_marker: SharedPath) -> None:
        """Write a commit marker. It covers earlier batches, so delete this run's previous one."""
        commit_marker.touch()
        if previous_marker := self._own_receipts.get(batch.writer):
            previous_marker.remove()
        self._own_receipts[batch.writer] = commit_marker


def move_files(source: SharedPath, target: SharedPath) -> None:
    """Move data files from ``source`` to ``target``, preserving the partition layout."""
    target.make_folder()
    move_all(list(_plan_moves(source, target)))


def land_files(source: SharedPath, root: SharedPath) -> None:
    """Set each data file's mtime to now and move it to this hour's directory under ``root``."""
    moves = list(_plan_moves(source, get_landing_folder(root)))
    for file, _ in moves:
        file.date_now()
    move_all(moves)


def move_all(moves: Sequence[tuple[SharedPath, SharedPath]]) -> None:
    """Rename each path to its target in parallel, creating parent directories as needed."""
    for target in {
        target.path.rpartition("/")[0]: target for _, target in moves
    }.values():
        target.parent.make_folder()
    with ThreadPoolExecutor(_MOVES_AT_ONCE) as pool:
        list(pool.map(lambda move: SharedPath.move_to(*move), moves))


def _plan_moves(
    source: SharedPath, target: SharedPath
) -> Iterator[tuple[SharedPath, SharedPath]]:
    for entry in source.children():
        if "=" in entry.name:
            yield from _plan_moves(entry, target / entry.name)
        else:
            yield entry, target / entry.name
