"""Atomic replacement of table files alongside concurrent appends.

New files are staged with a manifest listing them and the files they replace. The new files are
moved in, a single marker commits the rewrite, and the old files are moved out. Readers exclude the
new files before the commit and the old files after it. If a run is interrupted, the next one
resumes from the manifest.
"""

import json
import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, element_at, split

from tillflow.paths import SharedPath
from tillflow.sinks.batches import move_all, move_files

log = logging.getLogger(__name__)

_MANIFEST_FILE = "note.json"
_SWITCHED_MARKER = "switched"


class RewriteManager:
    """Manages file rewrites for a partitioned table. Only one job may rewrite a table at a time."""

    def __init__(self, root: SharedPath):
        self.root = root
        self._pending = root / "_rewrites"
        self._finished = root / "_replaced"

    def replace(
        self,
        old_files: Sequence[SharedPath],
        write_fn: Callable[[SharedPath], object],
        target: SharedPath | None = None,
    ) -> None:
        """Replace ``old_files`` with the partitions ``write_fn`` writes to a staging directory.

        If ``target`` is given, the new files go to that table instead. The old files are retained
        under ``_replaced`` so that the rewrite can be rolled back.
        """
        work_dir = self._pending / uuid4().hex
        write_fn(work_dir / "new")
        new_files = [
            file for part in (work_dir / "new").children() for file in part.children()
        ]
        manifest = {
            "old": [f"{file.parent.name}/{file.name}" for file in old_files],
            "new": [f"{file.parent.name}/{file.name}" for file in new_files],
            "target": target and target.uri,
        }
        (work_dir / _MANIFEST_FILE).write_text(json.dumps(manifest))
        self._finish(work_dir)

    def finish_interrupted(self) -> None:
        """Resume rewrites that were interrupted after writing their manifest."""
        for work_dir in self._begun():
            self._finish(work_dir)

    def settled(self, read_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return a consistent snapshot from ``read_fn``, with no partially applied rewrites."""
        while True:
            initial_state = self._progress()
            try:
                excluded = [
                    name
                    for work_dir in self._begun()
                    for name in self._not_counting(work_dir)
                ]
                df = read_fn()
            except Exception:
                # Retry if a rewrite may have moved a file during listing; otherwise re-raise.
                if self._progress() == initial_state:
                    raise
                continue
            if self._progress() == initial_state:
                return (
                    df.filter(~_partition_and_file().isin(excluded)) if excluded else df
                )

    def _finish(self, work_dir: SharedPath) -> None:
        manifest = json.loads((work_dir / _MANIFEST_FILE).read_text())
        if not (work_dir / _SWITCHED_MARKER).exists():
            move_files(
                work_dir / "new",
                SharedPath(work_dir.spark, manifest["target"] or self.root.path),
            )
            (work_dir / _SWITCHED_MARKER).touch()
        remaining_files = [
            name for name in manifest["old"] if (self.root / name).exists()
        ]
        move_all(
            [(self.root / name, work_dir / "old" / name) for name in remaining_files]
        )
        move_all([(work_dir, self._finished / work_dir.name)])
        log.info(
            "what was replaced in %s is kept in %s",
            self.root,
            self._finished / work_dir.name,
        )

    def _begun(self) -> list[SharedPath]:
        return [
            path
            for path in self._pending.children()
            if (path / _MANIFEST_FILE).exists()
        ]

    def _not_counting(self, work_dir: SharedPath) -> list[str]:
        manifest_key = "old" if (work_dir / _SWITCHED_MARKER).exists() else "new"
        return json.loads((work_dir / _MANIFEST_FILE).read_text())[manifest_key]

    def _progress(self) -> tuple:
        """Return a state token that changes whenever a rewrite starts, commits or finishes."""
        in_progress = [
            (path.name, (path / _SWITCHED_MARKER).exists()) for path in self._begun()
        ]
        return in_progress, self._finished.count()


def _partition_and_file() -> Column:
    """Return each row's source file in the manifest's ``partition/file`` format.

    The partition is required because a task uses the same file name in every partition.
    """
    partition = element_at(split("_metadata.file_path", "/"), -2)
    return concat_ws("/", partition, "_metadata.file_name")
