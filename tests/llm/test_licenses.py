"""Test license labeling, overlap resolution and base phrase counts."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from slottrace.llm import queries
from slottrace.llm.licenses import (
    Detection,
    Rule,
    resolve_overlaps,
    scan_licenses,
    load_standard_rules,
)
from tests.llm.support import DOCUMENT_SCHEMA, get_physical_plan

LICENSE_CASES = {
    "Released under the MIT License.": ["mit"],
    "Das Auto mit dem Anhänger, 50 cc by design.": [],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    " * Licensed under the Apache\n * License, Version 2.0": ["apache-2"],
    "licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "CC BY-NC-SA 4.0, formerly BSD 3-Clause": ["cc-by-nc-sa-4", "bsd-3-clause"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd-4"],
    "see https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3"],
    "This is not licensed under the MIT license, and is GPL-compatible.": [],
    "© 2021 Someone. Tous droits réservés.": ["copyright", "all-rights-reserved"],
}


def test_assigns_most_specific_label(spark):
    documents_df = spark.createDataFrame(
        list(enumerate(LICENSE_CASES)), DOCUMENT_SCHEMA
    )
    scanned_df = scan_licenses(documents_df)
    assert {
        row.text: [d.label for d in row.detections] for row in scanned_df.collect()
    } == LICENSE_CASES
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert scan_licenses(documents_df.limit(0)).collect() == []


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    for rule in load_standard_rules():
        match_strategy = st.from_regex(
            re.sub(r"\(\?![^)]*\)", "", rule.pattern), fullmatch=True
        )
        assert rule.keyword in data.draw(match_strategy).split(" ")
        assert re.compile(rule.pattern).groups == rule.label.count("{}")
        assert rule.priority >= 0


def test_overlaps_are_resolved_by_priority_then_containment_then_order():
    spans = [
        ("name", 0, 4, "touches a higher one"),
        ("version", 3, 6, "stays: higher"),
        ("name", 10, 15, "stays: outer"),
        ("name", 10, 15, "same words, later rule"),
        ("name", 11, 15, "inside"),
        ("name", 14, 17, "stays: only overlaps"),
    ]
    detections = [Detection(*fields, Rule(kind, "", "", "")) for kind, *fields in spans]
    detections.append(
        Detection(12, 13, "stays: pinned", Rule("hint", "", "", "", pinned=True))
    )
    retained_labels = {
        detection.label for detection in resolve_overlaps(detections, 20)
    }
    assert retained_labels == {
        detection.label for detection in detections if "stays" in detection.label
    }


def test_report_counts_every_base_phrase_occurrence(spark, corpus, tmp_path):
    texts = pq.read_table(f"{corpus}/documents.parquet")["text"].to_pylist()
    texts += [
        None,
        "",
        "CC_BY-NC cc by nc",
        "not released under the MIT license",
        "écc by nc",
    ]
    texts += ["word " * 100_000 + "Apache License Version 2"] + ["cc by nc " * 3000] * 2
    table = pa.table({"doc_id": range(len(texts)), "text": texts, "detections": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    report = sorted(queries.license_report(spark, str(tmp_path)).collect())
    for row, text in zip(report, texts, strict=True):
        lowercased = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        matches = [
            (start, label)
            for phrase, label in queries.BASE_PHRASES.items()
            for start in range(len(words))
            if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        first = min(starts, default=None)
        last = max(starts, default=None)
        assert row[1:6] == (len(words), len(matches), first, last, ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0
