"""Incrementally scan every version of every file for secrets, without rescanning any content.

Each text is a *blob*, content-addressed by its SHA-256. A ledger records the rule versions that
each blob has been scanned with, and their findings. A scan processes only the (blob, rule version)
pairs missing from the ledger, and joins the findings back to all paths that contain the blob. The
ledger stores positions, never the secrets. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.operators.joins import skew_join
from shelfspark.scratch import materialize
from shelfspark.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class Rule:
    """A detection rule, defined by a Java regex that must not match the empty string.

    Matching is leftmost and non-overlapping. Matches are then dropped if capture group
    ``value_group`` has fewer than ``min_value_length`` characters.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_value_length: int = 0

    @property
    def version(self) -> str:
        """A fingerprint of the rule definition, so that only edited rules are rerun."""
        definition = f"{self.value_group}:{self.min_value_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_value_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)


class BlobLedger:
    """An append-only Parquet table of (blob, rule_versions, findings).

    Each row holds the complete findings for its blob and rule versions, so the ledger stays
    consistent if a scan is interrupted or recorded twice.
    """

    SCHEMA = (
        "blob binary, rule_versions array<string>, "
        "findings array<struct<rule_version: string, start: bigint, end: bigint>>"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        if HadoopFileSystem(self.spark, self.path).exists(self.path):
            return self.spark.read.schema(self.SCHEMA).parquet(self.path)
        return self.spark.range(0).select(
            F.inline(F.array().cast(f"array<struct<{self.SCHEMA}>>"))
        )

    def append(self, scan_results: DataFrame) -> None:
        scan_results.write.mode("append").parquet(self.path)


def scan_secrets(
    file_versions: DataFrame,
    ledger: BlobLedger,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Update the ledger and return each row's ``keys``, ``blob`` and ``spans``.

    ``file_versions`` has ``text`` and the ``keys`` columns that identify its location, such as a
    path and a commit. ``spans`` lists (kind, start, end) for each full match, in code points with
    an exclusive end, sorted by start and then by the order of ``rules``.

    Null text is treated as the empty blob, which has no spans. Null and duplicate keys are
    preserved: each input row produces one output row. Empty input returns no rows.
    """
    text = F.coalesce("text", F.lit(""))
    contents = file_versions.select(
        F.struct(*keys).alias("path"),
        F.unhex(F.sha2(text, 256)).alias("blob"),
        text.alias("text"),
    )
    blob_paths = materialize(contents.drop("text"))
    rule_versions = F.lit([rule.version for rule in rules]).cast("array<string>")

    # Read each unscanned blob from just one of its paths, so its duplicates cannot skew a task.
    path_hash = F.xxhash64("path")
    scanned = ledger.read().groupBy("blob")
    scanned = scanned.agg(F.flatten(F.collect_list("rule_versions")).alias("seen"))
    unscanned = (
        blob_paths.groupBy("blob")
        .agg(F.min(path_hash).alias("place"))
        .join(scanned, "blob", "left")
        .withColumn(
            "rule_versions",
            F.array_except(rule_versions, F.coalesce("seen", F.array())),
        )
        .filter(F.size("rule_versions") > 0)
    )
    # Materialize so Spark can broadcast the unscanned set when it is small, and not shuffle text.
    pending = contents.withColumn("place", path_hash).join(
        materialize(unscanned), ["blob", "place"]
    )
    ledger.append(_scan_blobs(pending, rules))

    findings = ledger.read().select("blob", F.inline("findings"))
    rule_rank = F.array_position(rule_versions, F.col("rule_version")).cast("int")
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
    spans = F.transform(
        F.sort_array(F.collect_set(F.struct("start", rule_rank.alias("rank"), "end"))),
        lambda span: F.struct(
            F.element_at(kinds, span["rank"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    spans_by_blob = (
        findings.filter(rule_rank > 0).groupBy("blob").agg(spans.alias("spans"))
    )
    return skew_join(blob_paths, spans_by_blob, "blob", "left").select(
        "path.*",
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def _scan_blobs(pending: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan (blob, text, rule_versions) rows and return the ledger rows to append.

    Spark can extract regex matches and the gaps between them, but not their offsets, so those are
    computed as a running sum of the lengths.
    """
    matches = {
        f"matches_{index}": F.when(
            F.array_contains("rule_versions", rule.version),
            F.regexp_extract_all("text", F.lit(rule.pattern), 0),
        )
        for index, rule in enumerate(rules)
    }
    match_info = F.concat(
        *(_describe_matches(rule, F.col(name)) for rule, name in zip(rules, matches))
    )
    match_window = Window.partitionBy("blob", "step.rule_version").orderBy("number")
    finding = F.struct(
        "step.rule_version", (F.col("end") - F.col("step.length")).alias("start"), "end"
    )
    return (
        pending.withColumns(matches)
        .select("blob", "rule_versions", match_info.alias("steps"))
        .select(
            "blob", "rule_versions", F.posexplode_outer("steps").alias("number", "step")
        )
        .repartition("blob")
        .distinct()
        .withColumn(
            "end", F.sum(F.col("step.gap") + F.col("step.length")).over(match_window)
        )
        .groupBy("blob", "rule_versions")
        .agg(F.collect_list(F.when(F.col("step.accepted"), finding)).alias("findings"))
    )


def _describe_matches(rule: Rule, matches: Column) -> Column:
    """Return the rule version, preceding gap length, length and ``accepted`` flag of each match."""
    values = matches
    if rule.value_group:
        values = F.regexp_extract_all("text", F.lit(rule.pattern), rule.value_group)
    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
    match_info = F.transform(
        F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value")),
        lambda entry: F.struct(
            F.lit(rule.version).alias("rule_version"),
            F.length(entry["gap"]).alias("gap"),
            F.length(entry["match"]).alias("length"),
            (F.length(entry["value"]) >= rule.min_value_length).alias("accepted"),
        ),
    )
    return F.when(F.size(matches) > 0, match_info).otherwise(F.array())
