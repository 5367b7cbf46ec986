"""Helpers for reading corpus tables and filtering documents by an operator's decisions."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, crc32, lit

from tillflow.operators.joins import broadcast_if_small
from tillflow.workspace import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def is_held_out() -> Column:
    """Flag the 25% of documents, selected by id hash, held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked as kept in ``decisions`` (``doc_id``, ``kept``), with all columns.

    Expects one decision per row of ``documents``. Rows that share an id, including a null id, are
    retained if any of them is kept, and are then deduplicated by text.
    The documents are not shuffled as long as the ids to remove are small enough to broadcast.
    """
    decisions_by_id = decisions.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    flagged_ids = materialize(
        decisions_by_id.filter(~col("kept") | (col("rows") > 1)), "exceptions"
    )
    num_flagged, num_kept_duplicates = flagged_ids.agg(
        count("*"), count_if("kept")
    ).head()

    def join_on_doc_id(ids_df: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids_df.select("doc_id"), num_flagged)
        return documents.join(ids, documents["doc_id"].eqNullSafe(ids["doc_id"]), how)

    unique_id_docs = join_on_doc_id(flagged_ids, "left_anti")
    if not num_kept_duplicates:
        return unique_id_docs
    duplicate_id_docs = join_on_doc_id(flagged_ids.filter("kept"), "left_semi")
    return unique_id_docs.union(duplicate_id_docs.dropDuplicates(["doc_id", "text"]))
