"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA OUT``.

Each stage consumes the full output of the previous stage. Results are materialized as Parquet, so
losing an executor requires recomputing at most part of one stage. Every stage except the last
preserves its input columns, and empty input produces empty output. See the operators in
``shelfspark.llm`` for how nulls, ties and duplicate rows are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.language import fit_language_model, identify_language
from shelfspark.llm.line_dedup import remove_repeated_blocks
from shelfspark.llm.mixing import mix_sources
from shelfspark.llm.near_dedup import find_near_duplicates
from shelfspark.llm.packing import pack_documents
from shelfspark.llm.queries import END_OF_DOCUMENT, token_counts, resolve_tokenizer_file
from shelfspark.scratch import discard, materialize, temporary_tables
from shelfspark.session import build_session

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents scoring at least ``MIN_LANGUAGE_SCORE`` for a language found in ``lang``.

    Texts that are null or contain no letters are dropped, as are all rows if none has a ``lang``.
    Filtering uses the prediction, not the row's own nullable ``lang``. Retained rows are unchanged.
    """
    nested_df = docs.select("text", F.struct("*").alias("row"))
    predictions_df = identify_language(nested_df, fit_language_model(docs))
    return predictions_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document and update ``n_chars``.

    Documents reduced to whitespace are dropped. Documents with no removed blocks are unchanged.
    """
    other_columns = F.struct("*").withField("text", F.lit("")).alias("row")
    deduplicated_df = remove_repeated_blocks(
        docs.select("doc_id", "text", other_columns)
    )
    is_unchanged = F.size("removed_blocks") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    filtered_df = deduplicated_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Texts without words and rows without an id are not clustered and are retained. Filtering is by
    id, so rows that share a retained row's id are also retained.
    """
    grouped_by_id = find_near_duplicates(docs, shingle_words=5, threshold=0.8).groupBy(
        "doc_id"
    )
    duplicate_ids_df = (
        grouped_by_id.agg(F.bool_or("kept").alias("kept"))
        .filter("not kept")
        .select("doc_id")
    )
    deduplicated_df = docs.join(
        duplicate_ids_df.hint("shuffle_hash"), "doc_id", "left_anti"
    )
    return deduplicated_df.select(*(f"`{name}`" for name in docs.columns))


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count.

    A document appears once for each time it is sampled. Null sources form a single source, a null
    text counts as one token, and duplicate rows count as separate documents.
    """
    join_keys = ["id_hash", "content_hash"]
    hashes = [
        F.xxhash64("doc_id").alias(join_keys[0]),
        F.xxhash64("text", "source").alias(join_keys[1]),
    ]
    samples_df = mix_sources(
        token_counts(docs.select(*hashes, "doc_id", "source", "text"))
    )
    samples_df = samples_df.groupBy(join_keys).agg(
        F.count("*").cast("int").alias("uses")
    )
    unique_docs_df = docs.select(*hashes, F.struct("*").alias("row")).dropDuplicates(
        join_keys
    )
    sampled_docs_df = unique_docs_df.join(samples_df.hint("shuffle_hash"), join_keys)
    return sampled_docs_df.select(F.inline(F.array_repeat("row", F.col("uses"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document copy into 4,096-token sequences and return segments with token ids."""
    segments_df = pack_documents(docs, resolve_tokenizer_file(), END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", even_out_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` table and return the packed segments.

    Each stage's output is written to the shared folder and deleted once the next is written.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_outputs = []
    for _, stage in PIPELINE_STAGES:
        with temporary_tables(spark) as retain:
            docs = retain(materialize(stage(spark, docs, sf_dir)))
        discard(*previous_outputs)
        previous_outputs = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack documents."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.out)
