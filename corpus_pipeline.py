"""Preprocess raw documents into packed training sequences.

Each stage consumes the output of the previous one. Every stage except the last preserves the
input schema, including any extra columns. Empty input produces empty output at every stage.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS SEQUENCES
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillflow.llm.corpus import read_table, get_tokenizer_path
from tillflow.llm.exact_dedup import remove_exact_duplicates
from tillflow.llm.jobs import WORD_VOCABULARY
from tillflow.llm.language import filter_known_languages, train_language_model
from tillflow.llm.packing import Packer
from tillflow.llm.secret_scan import SecretScanner
from tillflow.llm.simhash import without_near_duplicates
from tillflow.session import build_session
from tillflow.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on labelled documents and drop rows with low-confidence results.

    Null and empty texts are dropped. Documents without a ``lang`` label are still classified by
    their text. If no document is labelled, only texts that contain no letters are dropped.
    """
    return filter_known_languages(docs, train_language_model(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping one row with the lowest ID per group.

    Null text is treated as empty. Rows that share an ID are kept or dropped together.
    """
    return remove_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per SimHash cluster. Blank texts form a single cluster."""
    return without_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials found in only a few sources. All rows are kept; null text stays null."""
    return SecretScanner().redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into 2048-token sequences. Null text yields only an EOS token."""
    chunks_df = Packer().pack(docs, get_tokenizer_path(WORD_VOCABULARY), by_words=True)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write its padded sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("sequences", help="a new folder for the result, as Parquet")
    args = parser.parse_args()
    chunks_df = run(build_session(), args.corpus)
    Packer().sequences(chunks_df, stored=True).write.parquet(args.sequences)


if __name__ == "__main__":
    main()
