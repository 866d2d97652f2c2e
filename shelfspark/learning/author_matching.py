"""Entity resolution for author records.

Two records match if they have similar names *and* shared evidence: a work with the same title, or
near-duplicate biographies. A name alone is insufficient, since different people often share one.
Encyclopedia biographies are excluded because they are looked up by name, so namesakes share them.

To avoid pairwise comparisons, each record gets match keys that combine a name variant with one
piece of evidence. Records that share keys are clustered into connected components. A key is used
only if a chance match is unlikely given the frequencies of the name and the evidence. Within a
single work, a name with a first initial also matches a full name if there is exactly one candidate.
"""

from __future__ import annotations

import unicodedata
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.functions.evaluation import prevent_filter_pushdown
from shelfspark.functions.text import plain
from shelfspark.operators.graph import connected_components
from shelfspark.operators.joins import semi_join, skew_join, union_all
from shelfspark.schema import ENCYCLOPEDIA_SOURCE
from shelfspark.scratch import materialize

# Map each accented Latin letter to its unaccented base letter.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}
# Tolerate typos only in longer words, since one letter can distinguish short names (Jon vs. Jan).
_MIN_TYPO_LENGTH = 6
# MinHash LSH: texts with 80% bigram similarity share a band 96% of the time; at 20%, 1 in 400.
_BANDS, _HASHES_PER_BAND = 8, 5
# Maximum expected number of same-name record pairs that share a key by chance.
_MAX_EXPECTED_FALSE_MATCHES = 0.05
# Smoothing term added to the record count, since a small catalogue inflates relative frequencies.
_UNSEEN_RECORDS = 1000
# Generic titles that only name a genre are treated as common regardless of observed frequency.
_COLLECTIVE_TITLE_PATTERN = (
    r"\A(the )?((collected|complete|selected|new|short) )*"
    r"(poems|poetry|works|writings|essays|stories|tales|plays|novels|letters|memoirs)\z"
)


def match_author_records(catalog: Catalog) -> DataFrame:
    """Return one row per author record, with the lowest aid in its cluster as ``person_aid``.

    ``record_count`` is the cluster size. ``evidence`` is ``work``, ``biography`` or ``both`` for
    matched records, and null otherwise.
    """
    authors_df = catalog.authors.withColumn(
        "name", F.array_join(_tokenize_name(F.col("name")), " ")
    )
    authors_df = materialize(authors_df.filter(F.col("name") != ""))
    variants_df = materialize(_shared_name_variants(authors_df))
    links_df = semi_join(catalog.work_authors, catalog.works, "wid")
    same_work_df = union_all(
        [
            skew_join(links_df, variants_df, "aid"),
            _match_abbreviated_names(authors_df, links_df),
        ]
    )
    same_work_df = same_work_df.withColumn("kind", F.lit("work"))
    match_keys_df = union_all(
        [_find_distinctive_evidence(catalog, variants_df), same_work_df]
    ).select(
        "aid",
        "kind",
        F.sha2(F.to_json(F.struct("form", "kind", "clue", "wid")), 256).alias("key"),
    )
    match_keys_df = materialize(match_keys_df.distinct())
    clusters_df = connected_components(match_keys_df, "key", "aid")

    shared_keys_df = match_keys_df.groupBy("key").count().filter(F.col("count") > 1)
    evidence_type = F.when(F.min("kind") == F.max("kind"), F.min("kind")).otherwise(
        "both"
    )
    matched_df = skew_join(match_keys_df, shared_keys_df, "key", "left_semi")
    evidence_df = matched_df.groupBy("aid").agg(evidence_type.alias("evidence"))
    return (
        catalog.authors.join(clusters_df, "aid", "left")
        .join(evidence_df, "aid", "left")
        .select(
            "aid",
            "name",
            F.coalesce("root", "aid").alias("person_aid"),
            F.coalesce("size", F.lit(1)).alias("record_count"),
            "evidence",
        )
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _tokenize_name(name: Column) -> Column:
    """Tokenize a name, ignoring case, accents and punctuation; ``Vale, Ada`` is ``Ada Vale``."""
    reordered = F.regexp_replace(F.lower(name), r"\A([^,]+),([^,]+)\z", "$2 $1")
    unaccented = F.translate(
        reordered, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return _extract_words(F.regexp_replace(unaccented, r"[\u0300-\u036f'’]", ""))


def _shared_name_variants(authors_df: DataFrame) -> DataFrame:
    """Return (aid, form) for name variants shared by multiple records.

    Variants are the name itself, the name with one letter deleted from a long word, and the name
    without middle initials if some record uses that spelling.
    """
    name_counts_df = authors_df.groupBy("name").count()
    name, position = F.col("name"), F.col("place")

    prefix = F.left(name, position - 1)
    suffix = F.substr(name, position + 1)
    word = F.concat(
        F.substring_index(prefix, " ", -1), F.substring_index(suffix, " ", 1)
    )
    typos_df = (
        name_counts_df.withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.length(name)))
        )
        .filter(
            (F.substring(name, position, 1) != " ")
            & (F.length(word) >= _MIN_TYPO_LENGTH - 1)
        )
        .select("name", F.concat(prefix, suffix).alias("form"))
    )
    exact_names_df = name_counts_df.select("name", name.alias("form"), "count")
    no_initials_df = name_counts_df.select(
        "name", F.regexp_replace(name, r" \p{L}(?= )", "").alias("form")
    )
    variants_df = union_all(
        [
            exact_names_df,
            typos_df,
            skew_join(no_initials_df, exact_names_df, "form", "left_semi"),
        ]
    )
    variants_df = variants_df.withColumn("form", F.xxhash64("form"))

    is_shared = (F.min("name") != F.max("name")) | (F.max("count") > 1)
    shared_variants_df = (
        variants_df.groupBy("form")
        .agg(is_shared.alias("contested"))
        .filter("contested")
    )
    candidates_df = (
        skew_join(variants_df, shared_variants_df, "form", "left_semi")
        .select("name", "form")
        .distinct()
    )
    return skew_join(authors_df, candidates_df, "name").select("aid", "form")


def _match_abbreviated_names(authors_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return (aid, wid, form) where a name like ``J. Vale`` matches only one full name on a work."""
    name = F.col("name")
    short_name = F.concat_ws(
        " ", F.left(name, F.lit(1)), F.substring_index(name, " ", -1)
    )
    is_abbreviated = name.rlike(r"\A\p{L} ")
    credits_df = skew_join(links_df, authors_df.filter(name.contains(" ")), "aid")
    credits_df = credits_df.filter(~is_abbreviated | (name == short_name)).withColumn(
        "form", F.xxhash64(short_name)
    )
    full_name = F.when(~is_abbreviated, name)
    is_unambiguous = F.max(is_abbreviated) & (F.min(full_name) == F.max(full_name))
    matches_df = (
        credits_df.groupBy("wid", "form")
        .agg(is_unambiguous.alias("certain"))
        .filter("certain")
    )
    return skew_join(credits_df, matches_df, ["wid", "form"], "left_semi").select(
        "aid", "wid", "form"
    )


def _find_distinctive_evidence(catalog: Catalog, variants_df: DataFrame) -> DataFrame:
    """Return (aid, form, kind, clue) for evidence namesakes are unlikely to share by chance."""
    evidence_cols = ["kind", "clue"]
    evidence_df = materialize(_gather_evidence(catalog, variants_df).distinct())
    candidates_df = skew_join(evidence_df, variants_df, "aid")
    keys_df = (
        candidates_df.groupBy("form", *evidence_cols)
        .agg(F.count("*").alias("sharing"))
        .filter("sharing > 1")
    )
    keys_df = skew_join(
        keys_df,
        evidence_df.groupBy(evidence_cols).agg(F.count("*").alias("holders")),
        evidence_cols,
    )
    keys_df = skew_join(
        keys_df,
        variants_df.groupBy("form").agg(F.count("*").alias("namesakes")),
        "form",
    )
    # Add a pseudocount of 0.5 so evidence never seen with another name has a nonzero frequency.
    background_count = F.col("holders") - F.col("sharing") + 0.5
    background_rate = background_count / (catalog.authors.count() + _UNSEEN_RECORDS)
    pair_count = F.col("namesakes") / 2 * (F.col("namesakes") - 1)
    distinctive_keys_df = keys_df.filter(
        pair_count * background_rate <= _MAX_EXPECTED_FALSE_MATCHES
    )
    return skew_join(
        candidates_df, distinctive_keys_df, ["form", *evidence_cols], "left_semi"
    )


def _gather_evidence(catalog: Catalog, candidates_df: DataFrame) -> DataFrame:
    """Return (aid, kind, clue) from all authors' titles and candidates' non-encyclopedia bios."""
    credits_df = skew_join(catalog.work_authors, catalog.works, "wid")
    titles_df = credits_df.select(
        "aid", F.lit("work").alias("kind"), plain(F.col("title")).alias("clue")
    )
    bios_df = semi_join(catalog.bios, candidates_df, "aid").filter(
        F.col("source") != ENCYCLOPEDIA_SOURCE
    )
    tokenized_df = bios_df.withColumn(
        "words", _extract_words(F.lower("b_text"))
    ).filter(F.size("words") > 1)
    bigrams_df = tokenized_df.withColumn(
        "pairs", prevent_filter_pushdown(_hash_bigrams(F.col("words")))
    )
    bio_bands_df = bigrams_df.select(
        "aid", F.lit("biography"), F.explode(_minhash_bands(F.col("pairs")))
    )
    is_specific_title = (F.col("clue") != "") & ~F.col("clue").rlike(
        _COLLECTIVE_TITLE_PATTERN
    )
    return titles_df.filter(is_specific_title).union(bio_bands_df)


def _hash_bigrams(words: Column) -> Column:
    bigram_count = F.size(words) - 1
    return F.zip_with(
        F.slice(words, 1, bigram_count),
        F.slice(words, 2, bigram_count),
        lambda a, b: F.hash(a, b),
    )


def _minhash_bands(items: Column) -> Column:
    """Return MinHash LSH band keys. Similar sets likely share one; dissimilar sets rarely do."""

    def compute_minhash(seed: int) -> Column:
        return F.array_min(
            F.transform(items, lambda item: F.xxhash64(F.lit(seed), item))
        )

    band_seeds = batched(range(_BANDS * _HASHES_PER_BAND), _HASHES_PER_BAND)
    return F.array(
        [F.xxhash64(*map(compute_minhash, band)).cast("string") for band in band_seeds]
    )
