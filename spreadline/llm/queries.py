"""Queries that apply each operator to a full archive table with the production parameters."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    array_sort,
    col,
    concat,
    crc32,
    create_map,
    lit,
    sha2,
    transform,
)

from spreadline.llm.chat import format_chats
from spreadline.llm.language import fit_language_model, identify_languages
from spreadline.llm.licenses import LICENSE_NOTICES, scan_licenses
from spreadline.llm.lines import remove_repeated_lines
from spreadline.llm.minhash import find_near_duplicates
from spreadline.llm.mixing import mix_sources
from spreadline.llm.neighbours import build_index, search
from spreadline.llm.packing import pack_documents
from spreadline.llm.range_join import find_embedding_duplicates
from spreadline.llm.substrings import remove_repeated_passages
from spreadline.sources.archive import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
# The notices that the license report counts and locates.
BASE_NOTICES = ("mit license", "apache license", "general public license")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `documents`, `embeddings` or `conversations` from an archive."""
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_path(directory: str | None = None) -> str:
    """Return the tokenizer file path in `directory`, which defaults to `$TOKENIZER_DIR`."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(directory, TOKENIZER_FILE)


def get_reference_sql(name: str) -> str:
    """Return the brute-force DuckDB reference SQL for the named query."""
    return (files("spreadline.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on two-word shingles."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product of every 20th id."""
    vectors = read(spark, data_dir, "embeddings")
    return search(build_index(vectors, k=20), vectors.filter(col("vec_id") % 20 == 0))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's location and checksum."""
    pieces = pack_documents(
        read(spark, data_dir, "documents"), tokenizer_path(tokenizer_dir)
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and render each conversation, and report the edits applied."""
    return format_chats(read(spark, data_dir, "conversations"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and cluster near-duplicate embeddings per label at a cosine threshold of 0.98."""
    return find_embedding_duplicates(
        read(spark, data_dir, "embeddings"), threshold=0.98
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained with 25% of documents held out."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans across documents, keeping the first occurrence."""
    return remove_repeated_lines(read(spark, data_dir, "documents"), window=3)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a stream that downweights overrepresented sources."""
    return mix_sources(read(spark, data_dir, "documents"))


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Remove 20-word spans that occur earlier and return a digest of each remaining text."""
    docs = read(spark, data_dir, "documents")
    return remove_repeated_passages(docs, window=20, keep_layout=False).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, with match counts and positions for the three most common."""
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    label_map = create_map(
        *(lit(x) for name in BASE_NOTICES for x in (name, LICENSE_NOTICES[name]))
    )
    base_labels = transform(base_findings, lambda finding: label_map[finding["phrase"]])

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        array_size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings["word"]).alias("first_word"),
        array_max(base_findings["word"]).alias("last_word"),
        format_labels(base_labels).alias("base_labels"),
        format_labels(concat(base_labels, "labels")).alias("labels"),
        "score",
        "expression",
        "allowed",
    )
