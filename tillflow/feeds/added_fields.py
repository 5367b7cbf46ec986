"""Schema evolution for string fields that producers added after a table was created."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillflow.functions.payloads import get_string_at_path
from tillflow.schemas import FEEDS, INT, QUARANTINE, TEXT, struct


@dataclass(frozen=True)
class AddedFields:
    """Additional columns, each mapped to the dotted path of a string in the payload.

    A missing or non-string field yields null and never causes a message to be rejected. Each row
    is stored with the ``schema_version`` under which it was loaded.
    """

    version: int = 1
    paths: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        feed_columns = {name for feed in FEEDS for name in feed.table_schema.names}
        if conflicts := self.paths.keys() & {
            *feed_columns,
            *QUARANTINE.names,
            "schema_version",
            "outcome",
        }:
            raise ValueError(
                f"these columns exist already: {', '.join(sorted(conflicts))}"
            )

    @property
    def schema(self) -> StructType:
        """The schema of the added columns, including ``schema_version``."""
        return struct(schema_version=INT, **dict.fromkeys(self.paths, TEXT))

    def values(self) -> dict[str, Column]:
        """Return expressions that extract the fields from ``payload``, keyed by column name."""
        payload = col("payload")
        return {
            name: get_string_at_path(payload, path.split("."))
            for name, path in self.paths.items()
        }
