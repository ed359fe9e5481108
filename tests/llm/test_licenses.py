import re
from collections import Counter

import pytest

from chatsieve.llm import queries
from chatsieve.llm.license_templates import NOTICES
from chatsieve.llm.licenses import scan_licenses
from tests.llm.support import (
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_prose,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_scan(doc_id, text: str | None) -> tuple:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    ngrams = (
        (start, " ".join(words[start : start + n]))
        for n in (2, 3)
        for start in range(len(words) - n + 1)
    )
    matches = {start: PHRASES[ngram] for start, ngram in ngrams if ngram in PHRASES}
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def scan_texts(spark, texts: list[str], **options) -> list[list]:
    return [
        row.matches
        for row in sorted(
            scan_licenses(documents(spark, enumerate(texts)), **options).collect()
        )
    ]


def test_sample_results_match_reference_scan(spark, tables, sample_texts):
    rows = queries.license_scan(spark, tables).collect()
    assert Counter(row[:6] for row in rows) == Counter(
        reference_scan(*item) for item in sample_texts.items()
    )
    for row in rows:
        assert ("mit" in row.labels) == ("MIT License" in sample_texts[row.doc_id])
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_detects_every_notice_with_correct_span(spark):
    matches_per_doc = scan_texts(
        spark,
        [
            f"{generate_prose(0, 7)} {text} {generate_prose(1, 7)}"
            for _, text in NOTICES
        ],
    )
    for (label, text), matches in zip(NOTICES, matches_per_doc, strict=True):
        assert (label, 7, 6 + len(re.findall("[A-Za-z0-9]+", text)), 1.0) in matches


def test_matches_reworded_notice_only_with_key_phrases(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0",
        "Offered under an Apache License in its current version 2.0",
        "Licensed under the Apache License, Version 1.1",
        "The Apache helicopter needs a license, version 2.0",
    ]
    (exact,), (reworded,), other_version, unrelated = scan_texts(spark, texts)
    assert (
        exact.label == reworded.label == "apache-2.0"
        and reworded.score < exact.score == 1
    )
    assert other_version == unrelated == []


def test_custom_templates_match_and_require_key_phrase(spark):
    matches_per_doc = scan_texts(
        spark, ["It is for staff only."], templates=[("staff", "for {staff only}")]
    )
    assert matches_per_doc == [[("staff", 2, 4, 1)]]
    with pytest.raises(ValueError, match="key phrase"):
        scan_texts(spark, [], templates=[("staff", "for staff only")])


@pytest.mark.parametrize("n_copies", [0, 1])
def test_handles_edge_case_rows_and_empty_table(spark, tmp_path, n_copies):
    edge_case_texts = [
        "CC_BY",
        "cc cc by by cc\x00by",
        "cc\xa0by",
        "all rights",
        "reserved",
        "ALL\nRIGHTS--RESERVED " * 2000,
    ]
    rows = [*edge_case_rows(), *enumerate(edge_case_texts)] * n_copies
    documents(spark, rows, clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.license_scan(spark, str(tmp_path))
    assert Counter(row[:6] for row in result_df.collect()) == Counter(
        reference_scan(*row) for row in rows
    )
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("by_slices(") == 1
    )
