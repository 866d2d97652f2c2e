"""Named jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.embedding_dedup import find_embedding_duplicates
from shelfspark.llm.language import fit_language_model, identify_language
from shelfspark.llm.license_scan import scan_licenses
from shelfspark.llm.license_templates import NOTICES, PHRASES
from shelfspark.llm.line_dedup import remove_repeated_blocks
from shelfspark.llm.mixing import mix_sources
from shelfspark.llm.near_dedup import find_near_duplicates
from shelfspark.llm.neighbours import build_index, search_index
from shelfspark.llm.packing import pack_documents
from shelfspark.llm.secret_scan import BASE_RULES, BlobLedger, scan_secrets
from shelfspark.llm.tokens import token_count, tokenize
from shelfspark.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfspark.scratch import make_unique_path, materialize

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary file path in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder of {VOCABULARY}."
        )
    return os.path.join(directory, VOCABULARY)


def token_counts(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, counted as in packing, and materialize the result."""
    tokenized = tokenize(
        documents, resolve_tokenizer_file(tokenizer_dir), END_OF_DOCUMENT
    )
    return materialize(tokenized.withColumn("n_tokens", token_count("ids")).drop("ids"))


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out from classifier training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias(
        "held_out"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    documents = _read(spark, data_dir, "documents")
    pieces = pack_documents(
        documents, resolve_tokenizer_file(tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def source_mix(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mix with rebalanced sources."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(token_counts(documents, tokenizer_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and report what was removed."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text")
    num_removed = F.aggregate(
        "removed_blocks.lines", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return remove_repeated_blocks(documents).withColumn("n_removed_lines", num_removed)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other embeddings by cosine similarity for each id divisible by 50."""
    embeddings = _read(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count (cosine >= 0.95), component and ``kept`` flag."""
    return find_embedding_duplicates(
        _read(spark, data_dir, "embeddings"), threshold=0.95
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = _read(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~_is_held_out()))
    predictions = identify_language(documents.select("doc_id", "text"), model)
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training labels."""
    documents = _read(spark, data_dir, "documents")
    labels = _read(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("label")
    )
    scored = score_toxicity(
        documents, fit_toxicity_model(documents, labels.filter(~_is_held_out()))
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(), "score", predicted, "terms", "evidence"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences; the ``base`` columns cover only three short, exact names.

    ``score`` is the coverage of the best match, or 0 if there is no match.
    """
    scanned = scan_licenses(_read(spark, data_dir, "documents"), (*PHRASES, *NOTICES))
    base_matches = F.filter("matches", lambda match: match["template"] < len(PHRASES))

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("score"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest for the base rules.

    Reuse the same ``ledger_dir`` to scan incrementally, covering only new texts and changed rules.
    """
    ledger = BlobLedger(spark, ledger_dir or make_unique_path(spark, "ledger"))
    scanned = scan_secrets(_read(spark, data_dir, "documents"), ledger)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by word-bigram Jaccard similarity (>= 0.8) and flag which to keep."""
    return find_near_duplicates(
        _read(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )
