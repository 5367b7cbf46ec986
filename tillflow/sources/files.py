"""Streaming file source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.paths import SharedPath

# Files whose modification time is set on arrival can safely expire from the seen-files cache.
ARRIVAL_DATED_OPTIONS = {"maxFileAge": "1d"}

_OPTIONS = {
    # Partition directories may be created after the stream has started.
    "recursiveFileLookup": "true",
    # By default, Spark ignores new files modified more than a week before the latest file.
    "maxFileAge": "36500d",
}
# Process backlogs in batches of this size, oldest files first, to limit rework after a restart.
_BATCH_LIMIT = {"maxBytesPerTrigger": str(128 * 2**30)}


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    undivided: bool = False,
) -> DataFrame:
    """Stream existing and new files from a directory, glob pattern or single file path.

    If ``undivided`` is set, per-trigger limits are ignored and each batch reads all pending files.
    Use this when results depend on an ordering that file modification times do not reflect.
    """
    location = SharedPath(spark, path)
    if location.is_file():
        # The file source requires a directory or glob, so match a single file with a glob.
        path = f"{location.parent}/{{{location.name}}}"
    options = {**_OPTIONS, **(options or {})}
    if undivided:
        options = {
            name: options[name] for name in options if "pertrigger" not in name.lower()
        }
    elif "maxFilesPerTrigger" not in options:
        options = _BATCH_LIMIT | options
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )
