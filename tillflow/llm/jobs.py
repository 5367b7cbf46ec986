"""Jobs that run a single operator over a whole corpus and report row-level results.

A corpus is a folder with the Parquet tables ``documents``, ``labels`` and ``pages``. Large outputs
are reported as checksums so that runs can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    length,
    sha2,
    size,
)

from tillflow.llm import warc
from tillflow.llm.byte_bpe import ByteBpe
from tillflow.llm.corpus import is_held_out, read_table, get_tokenizer_path
from tillflow.llm.exact_dedup import mark_exact_duplicates
from tillflow.llm.language import train_language_model
from tillflow.llm.packing import Packer
from tillflow.llm.secret_scan import SecretScanner, build_span_report
from tillflow.llm.simhash import near_duplicates
from tillflow.llm.toxicity import train_toxicity
from tillflow.workspace import make_unique_path

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict on all of them."""
    documents = read_table(spark, folder, "documents")
    model = train_language_model(documents.filter(~is_held_out()))
    predictions = documents.select("doc_id", model.identify("text").alias("guess"))
    return predictions.select("doc_id", is_held_out().alias("held_out"), "guess.*")


def archive_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write pages to deduplicated WARC files, read them back and return per-page metadata."""
    output = output or make_unique_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(read_table(spark, folder, "pages")), output
    )
    return warc.resolve_revisits(
        warc.read_archives(spark, output),
        payload_bytes=length("payload").cast("long"),
        payload_digest=sha2("payload", 256),
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encode_and_decode(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and checksum the ids and decoded bytes."""
    tokenizer = ByteBpe.from_file(get_tokenizer_path(BYTE_VOCABULARY, tokenizers))
    return tokenizer.encode(read_table(spark, folder, "documents")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def pack_documents(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each chunk."""
    vocabulary_path = get_tokenizer_path(WORD_VOCABULARY, tokenizers)
    chunks = Packer().pack(
        read_table(spark, folder, "documents"), vocabulary_path, by_words=True
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose text is identical after whitespace normalization."""
    return mark_exact_duplicates(read_table(spark, folder, "documents"))


def score_toxicity(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Train a toxicity classifier on 75% of the labels and score every document."""
    documents = read_table(spark, folder, "documents")
    model = train_toxicity(
        documents, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    return documents.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(col("text")).alias("score"),
    ).withColumn("predicted", (col("score") >= threshold).cast("int"))


def scan_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Detect credentials in each document and flag those that appear in only a few sources."""
    return build_span_report(
        SecretScanner().scan(read_table(spark, folder, "documents"))
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of 3."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))
