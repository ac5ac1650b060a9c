"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py ARCHIVE OUTPUT

Each stage takes `(spark, docs, sf_dir)` and operates only on `docs`. All but the last return only
the document `COLUMNS`. Every stage drops rows with a null `doc_id`, deduplicates by `doc_id`
(keeping the row with the greatest text), and returns an empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from spreadline.llm.frames import bloom_join_by_id, deduplicate_by_id, settle
from spreadline.llm.language import UNDETERMINED, fit_language_model, identify_languages
from spreadline.llm.lines import remove_repeated_lines
from spreadline.llm.minhash import find_near_duplicates
from spreadline.llm.mixing import mix_sources
from spreadline.llm.packing import pack_documents
from spreadline.llm.queries import read, tokenizer_path
from spreadline.llm.sequences import assemble_sequences
from spreadline.session import build_session
from spreadline.sources.files import Location
from spreadline.sources.scratch import scratch_folder, scratch_scope

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is identified by a model trained on the labelled documents.

    Drops texts that are null, empty or contain no letters. A null `lang` is filled with the
    prediction. If no document is labelled, no language can be identified and the result is empty.
    """
    docs = deduplicate_by_id(docs, *COLUMNS)
    return (
        identify_languages(docs, fit_language_model(docs))
        .filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
        )
        .withColumn("lang", coalesce("lang", "lang_pred"))
        .select(*COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and recompute `n_chars`.

    Drops documents whose lines are all removed. Null and empty texts have no lines and are kept.
    """
    return (
        remove_repeated_lines(docs, "lang", "source")
        .filter((col("n_removed") == 0) | (col("n_removed") < col("n_lines")))
        .withColumn("n_chars", length("text").cast("long"))
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words are all kept."""
    docs = deduplicate_by_id(docs, *COLUMNS)
    duplicates = find_near_duplicates(docs, shingle_words=5, threshold=0.8).filter(
        ~col("kept")
    )
    return bloom_join_by_id(
        docs, settle(duplicates.select("doc_id"), "surplus"), "doc_id", "left_anti"
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample overrepresented sources. A null source is treated as its own source."""
    docs = deduplicate_by_id(docs, *COLUMNS)
    excluded = mix_sources(docs).filter(~col("selected"))
    return bloom_join_by_id(
        docs, settle(excluded.select("doc_id"), "surplus"), "doc_id", "left_anti"
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, interleaved by source. A null text yields only the end token id.

    Tables are unordered, so the interleaving is recomputed first. Source sizes already match their
    target weights at this stage, so no damping is needed.
    """
    docs = deduplicate_by_id(docs, *COLUMNS)
    segments = pack_documents(
        docs, tokenizer_path(), order=mix_sources(docs, damping=0)
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on an archive's documents, writing each result to the shared scratch folder.

    A stage's intermediate tables and the previous stage's output are released once it finishes.
    """
    docs = read(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in PIPELINE_STAGES:
        output = Location(spark, scratch_folder(spark, name))
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output.path)
        if previous_output is not None:
            previous_output.discard()
        docs = spark.read.parquet(output.path)
        previous_output = output
    return docs


def main() -> None:
    """Run the pipeline and write its padded sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("archive", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.archive)).write.parquet(args.output)


if __name__ == "__main__":
    main()
