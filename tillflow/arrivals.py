"""Landing folders partitioned by arrival hour, so streams can avoid listing the full history.

A stream records when it last caught up. After a restart, it lists only the partitions since then.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from tillflow.paths import SharedPath

_PARTITION_PREFIX = "hour="
_HOUR_FORMAT = "%Y%m%d%H"
_CAUGHT_UP_MARKER = "caught-up"
# Allows for clock skew and for files that land some time after their partition was chosen.
_SAFETY_MARGIN = timedelta(hours=1)


def get_landing_folder(root: SharedPath) -> SharedPath:
    """Return the landing partition for the current UTC hour."""
    return root / f"{_PARTITION_PREFIX}{datetime.now(UTC):{_HOUR_FORMAT}}"


def mark_caught_up(progress_path: SharedPath, caught_up_at: datetime) -> None:
    """Write a marker recording that a stream has read all files landed by ``caught_up_at``."""
    marker = (
        progress_path
        / _CAUGHT_UP_MARKER
        / f"{caught_up_at - _SAFETY_MARGIN:{_HOUR_FORMAT}}"
    )
    if not marker.exists():
        marker.touch()


def build_unread_hours_glob(spark: SparkSession, progress_path: str | None) -> str:
    """Build a glob matching the hourly partitions that may hold files a stream has not read."""
    markers = (
        (SharedPath(spark, progress_path) / _CAUGHT_UP_MARKER).children()
        if progress_path
        else []
    )
    return _PARTITION_PREFIX + (
        build_numeric_range_glob(markers[-1].name) if markers else "*"
    )


def build_non_partition_glob() -> str:
    """Build a glob matching non-hidden paths that other writers put outside hourly partitions."""
    mismatch_globs = (
        f"{_PARTITION_PREFIX[:i]}{{,[!{_PARTITION_PREFIX[i]}]*}}"
        for i in range(1, len(_PARTITION_PREFIX))
    )
    return f"{{[!._{_PARTITION_PREFIX[0]}]*,{','.join(mismatch_globs)}}}"


def build_numeric_range_glob(start: str) -> str:
    """Build a glob matching numbers >= ``start`` that have the same number of digits."""
    greater_globs = (
        f"{start[:i]}[{int(digit) + 1}-9]{'?' * (len(start) - i - 1)}"
        for i, digit in enumerate(start)
        if digit != "9"
    )
    return f"{{{','.join([start, *greater_globs])}}}"
