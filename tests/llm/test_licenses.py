"""Tests for licence notice detection, using brute-force matching and hand-written cases."""

import random
import re

import pytest

from forewatch.llm.licenses import (
    NOTICES,
    PHRASES,
    Template,
    build_license_index,
    scan_licenses,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    create_docs_with_ids,
    collect_by_doc_id,
    prose,
    split_words,
)


def scan(spark, texts):
    docs = documents(spark, texts)
    return collect_by_doc_id(scan_licenses(docs, build_license_index(docs)))


def notices(row):
    return {finding.label for finding in row.findings} - {
        phrase.label for phrase in PHRASES
    }


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(split_words(text)))


def brute_force_matches(words, template):
    """Return an indexed template's findings by testing every offset, without anchors or voting."""
    terms = template["terms"]
    slack = template["slack"]
    match_scores = {}

    def get_window(start, length, slack):
        return words[max(start - slack, 0) : max(start + length + slack, 0)]

    def matched_weight(start, slack):
        matched = (
            t
            for n, t in enumerate(terms, start)
            if t["word"] in get_window(n, 1, slack)
        )
        return sum(term["weight"] for term in matched)

    for start in range(-len(terms) - slack, len(words) + slack):
        passage = f" {' '.join(get_window(start, len(terms), slack))} "
        has_key_phrases = all(phrase in passage for phrase in template["key_phrases"])
        if has_key_phrases and matched_weight(start, slack) >= template["needed"]:
            match_scores[start] = (
                matched_weight(start, slack),
                matched_weight(start, 0),
                -start,
            )
    return [
        (
            max(start, 0),
            template["label"],
            template["exact"],
            score[0] / template["total"],
        )
        for start, score in match_scores.items()
        if score
        == max(
            s for other, s in match_scores.items() if abs(other - start) <= 2 * slack
        )
    ]


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(2)
    notice_words = [
        plain_words(notice.text) for notice in NOTICES if notice.key_phrases
    ]
    notice_words += [plain_words(notice.text) for notice in rng.sample(NOTICES, 20)]

    def generate_edited_notice():
        words = list(rng.choice(notice_words))
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(words) + 1)
            vocabulary = rng.choice([["and", "x", "so"], *notice_words])
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                vocabulary, k=rng.randint(0, 5)
            )
        return " ".join(words)

    texts = [
        " ".join(generate_edited_notice() for _ in range(rng.randint(1, 3)))
        for _ in range(250)
    ]
    docs = documents(spark, texts)
    index = build_license_index(docs)
    actual = [
        list(map(tuple, row.findings))
        for row in collect_by_doc_id(scan_licenses(docs, index))
    ]
    for words, findings in zip(map(plain_words, texts), actual, strict=True):
        assert findings == sorted(
            f for t in index.templates for f in brute_force_matches(words, t)
        )
    assert sum(score < 1 for findings in actual for *_, score in findings) > 15


def test_detects_spdx_tags_and_license_titles(spark):
    cases = {
        "// SPDX-License-Identifier: MIT": {"mit"},
        "# SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
        "SPDX-License-Identifier: GPL-2.0-only OR MIT": {"gpl-2.0", "mit"},
        "MIT License": {"mit"},
        "Apache License\n  Version 2.0, January 2004": {"apache-2.0"},
        "Creative Commons Attribution-ShareAlike 3.0": {"cc-by-sa-3.0"},
        "GNU Lesser General Public License v3.0": {"lgpl-3.0"},
        "SPDX-License-Identifier: Proprietary": set(),
        "She studied at MIT and lost her driving license": set(),
    }
    assert list(map(notices, scan(spark, cases))) == list(cases.values())


def test_finds_every_phrase_occurrence(spark):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "all rights",
        "Reserved",
        "general_public",
        "LICENSE",
        "byé",
        "lİcense",
    ]
    texts = [*EDGE_CASE_TEXTS, f"{LONG_TEXT} CC\x00by"] + [
        "".join(rng.choice(fragments) + rng.choice(" -\n.\u00a0") for _ in range(25))
        for _ in range(200)
    ]
    for text, row in zip(texts, scan(spark, texts), strict=True):
        words = plain_words(text)
        expected = [
            (start, label)
            for start in range(len(words))
            for label, phrase, _ in PHRASES
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        assert row.n_words == len(words)
        assert [finding[:2] for finding in row.findings] == expected


def test_each_notice_matches_only_its_own_label(spark):
    filler = prose(random.Random(1), 40)
    rows = scan(
        spark, [f"{filler}\n# {notice.text.upper()}.\n{filler}" for notice in NOTICES]
    )
    assert [notices(row) for row in rows] == [{notice.label} for notice in NOTICES]


def test_allows_rewording_but_requires_key_phrases(spark):
    reworded = (
        "Redistribution and any use in source and binary forms, with or without changes, "
        "are permitted provided the following conditions are met"
    )
    trailing_notice = "x " * 30_000 + "under the MIT license"
    negated = reworded.replace("are permitted", "are not permitted")
    older_version = "Licensed under the Apache License, Version 1.1"
    rows = scan(
        spark, [reworded, trailing_notice, negated, older_version, "mit der license"]
    )
    assert list(map(notices, rows)) == [{"bsd"}, {"mit"}, set(), set(), set()]
    assert [0.7 <= finding.score < 1 for finding in rows[0].findings] == [True]
    assert [tuple(finding) for finding in rows[1].findings] == [
        (30_002, "mit", True, 1)
    ]


def test_handles_duplicates_nulls_and_empty_input(spark):
    index = build_license_index(documents(spark, []))
    scanned_df = scan_licenses(
        create_docs_with_ids(spark, [(1, "cc by"), (1, "cc by"), (None, None)]), index
    )
    counts = [(row.doc_id, len(row.findings)) for row in collect_by_doc_id(scanned_df)]
    assert counts == [(1, 1), (1, 1), (None, 0)]
    assert not re.search(
        "Python|Arrow|Exchange", scanned_df._jdf.queryExecution().simpleString()
    )
    assert scan_licenses(documents(spark, []), index).count() == 0


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        build_license_index(documents(spark, []), [Template("mit", "MIT")])
