"""Test license matching against a brute-force search, and on modified notices."""

import random
import re

import pytest

from shelfspark.llm import queries
from shelfspark.llm.license_scan import scan_licenses
from shelfspark.llm.license_templates import TEMPLATES, Template
from tests.llm.corpus import documents, generate_text

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def brute_force_search(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    hits = [
        (start, label)
        for start in range(len(words))
        for phrase, label in BASE_PHRASES.items()
        if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
    ]
    first, last = (hits[0][0], hits[-1][0]) if hits else (None, None)
    return (
        len(words),
        len(hits),
        first,
        last,
        ",".join(sorted({label for _, label in hits})),
    )


def matches(spark, *texts: str) -> list[list[tuple]]:
    findings = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    return [[(match.start, match.label) for match in row.matches] for row in findings]


def test_finds_base_phrases_at_any_position(spark, tmp_path):
    rng = random.Random(2)
    parts = [
        "under the",
        "MIT",
        "license",
        "Apache License",
        "version",
        "2",
        "cc by",
        "NC",
        "é",
    ]
    separators = [" ", " ", ", ", "-", "\n", "_", "\x00", "\xa0", ""]
    texts = [
        "".join(
            rng.choice(parts) + rng.choice(separators)
            for _ in range(rng.randint(1, 150))
        )
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        "cc by",
        "nc",
        "cc by nc " * 5000,
        f"{generate_text(1, 100_000)} CC BY-NC",
    ]
    rows = [*enumerate(texts), (None, "cc by nc"), (0, texts[0])]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    findings = queries.license_findings(spark, str(tmp_path)).collect()
    text_by_id = dict(rows)
    assert len(findings) == len(rows)
    for row in findings:
        assert row[1:6] == brute_force_search(text_by_id[row.doc_id])
        assert set(row.base_labels.split(",")) <= set(row.labels.split(","))
        assert row.score == bool(row.labels)


def test_each_template_matches_only_its_own_license(spark):
    results = matches(
        spark,
        *(f"Some words before. {template.text}. After." for template in TEMPLATES),
    )
    for template, hits in zip(TEMPLATES, results, strict=True):
        assert (3, template.label) in hits and {label for _, label in hits} == {
            template.label
        }


def test_fuzzy_match_requires_exact_key_phrases(spark):
    notice = next(template.text for template in TEMPLATES if template.label == "bsd")
    assert matches(
        spark,
        notice.replace("following", "three next"),
        notice.replace("Redistribution and ", ""),
        notice.replace("are permitted", "are not permitted"),
        "In source and binary forms, some things are permitted.",
        "Licensed under the GNU General Public License, version 4.",
    ) == [[(0, "bsd")], [(0, "bsd")], [], [], []]


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            documents(spark, []), [Template("own", "free to use", ("to sell",))]
        )


def test_empty_input(spark):
    assert matches(spark) == []


def test_detects_licenses_beyond_base_phrases_in_sample(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    for row in queries.license_findings(spark, sample_dir).collect():
        assert row[1:6] == brute_force_search(texts[row.doc_id])
        if "under the GNU General Public License, version 3" in texts[row.doc_id]:
            assert "gpl-3" in row.labels.split(",")
