"""Fault injection helpers for failing a job at a specific step."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest


@contextmanager
def crash_in(owner, method, after=0):
    """Patch ``method`` to fail after ``after`` successful calls and assert the block raises."""
    original_method = getattr(owner, method)
    call_counter = count()

    def failing_method(*args, **kwargs):
        if next(call_counter) >= after:
            raise OSError("simulated crash")
        return original_method(*args, **kwargs)

    with patch.object(owner, method, failing_method), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def drop_last_commit(job):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(job.progress) / "commits"
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def corrupt_files(files):
    """Overwrite Parquet files with invalid data so that any job reading them fails."""
    chars_written = [file.write_text("not a Parquet file") for file in files]
    assert chars_written
