"""Base class for tables maintained by a streaming query."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tillflow.sinks.days import DailyTable
from tillflow.sinks.versions import KeyedTable
from tillflow.streaming.control import StreamJob


def get_checkpoint_path(path: str) -> str:
    """Return the checkpoint location for the live table at ``path``."""
    return f"{path}/progress"


class LiveTable(StreamJob):
    """A keyed table at ``path/table``, updated by a stream that checkpoints to ``path/progress``.

    Tables that grow with event volume pass a ``day`` expression to partition by.
    """

    def __init__(
        self,
        rows: DataFrame,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        day: Column | None = None,
    ):
        super().__init__(get_checkpoint_path(path))
        self.rows = rows
        table_args = rows.sparkSession, f"{path}/table", schema, keys
        self.table = (
            KeyedTable(*table_args) if day is None else DailyTable(*table_args, day)
        )

    def source(self) -> DataFrame:
        return self.rows

    def read(self) -> DataFrame:
        """Return the table contents as of the last completed micro-batch."""
        return self.table.read()
