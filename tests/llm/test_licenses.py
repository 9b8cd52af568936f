import random
import re
from re import _parser

import pytest

from baleyard.llm.licenses import RULES, Match, Rule, resolve_overlaps, scan_licenses
from baleyard.llm.queries import license_report, get_report_sql
from tests.llm.corpus import (
    as_multiset,
    make_corpus_df,
    edge_case_rows,
    random_text,
    split_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# These notices are synthetic test data and do not describe this file's license.
LICENSE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY 4.0, photos CC-BY-NC-SA": ["cc-by", "cc-by-nc-sa"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "GNU Lesser General Public\n * License, version 2.1": ["lgpl-2.1"],
    "Released under the MIT License.": ["mit"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Copyright (c) 2021 Example. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright",
    ],
    "Er kommt mit dem Zug; submit licenses to the Apache 2.0.65 server, acc by mail.": [],
}


def example(parsed, rng):
    """Generate a random string that matches a parsed regular expression, ignoring lookarounds."""
    parts = []
    for opcode, value in parsed:
        match opcode.name:
            case "LITERAL":
                parts.append(chr(value))
            case "RANGE":
                parts.append(chr(rng.randint(*value)))
            case "CATEGORY":
                parts.append("7")
            case "IN":
                parts.append(example([rng.choice(value)], rng))
            case "BRANCH":
                parts.append(example(rng.choice(value[1]), rng))
            case "MAX_REPEAT" | "MIN_REPEAT":
                parts += [
                    example(value[2], rng)
                    for _ in range(rng.randint(value[0], min(value[1], 2)))
                ]
    return "".join(parts)


def generate_matching_texts(rule, n):
    return [
        example(_parser.parse(rule.expression.pattern), random.Random(seed)) + " "
        for seed in range(n)
    ]


def brute_force_matches(text):
    """Apply every rule and compare matches pairwise to flag the suppressed ones."""
    normalized = f" {' '.join(split_words(text, lower=True, pattern=WORD_PATTERN))} "
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in rule.expression.finditer(normalized)
    ]
    return sorted(
        (*m, any(o[0] <= m[0] and m[1] <= o[1] and o[2] < m[2] for o in matches))
        for m in matches
    )


def test_every_rule_match_contains_a_keyword():
    assert len(RULES) >= 200
    for rule in RULES:
        for text in generate_matching_texts(rule, 25):
            assert rule.expression.match(text) and rule.keywords & set(text.split()), (
                rule,
                text,
            )


def test_no_rule_is_always_suppressed_by_another_label():
    for rule in RULES:
        unsuppressed_labels = (
            RULES[m[2]].label
            for text in generate_matching_texts(rule, 4)
            for m in brute_force_matches(text)
            if not m[3]
        )
        assert rule.label in unsuppressed_labels, rule


def test_most_specific_rule_determines_license_label(spark):
    result = (
        scan_licenses(make_corpus_df(spark, list(enumerate(LICENSE_NOTICES))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in result] == list(LICENSE_NOTICES.values())
    assert [row.score > 0 for row in result] == list(
        map(bool, LICENSE_NOTICES.values())
    )


def test_keyword_prefiltered_scan_matches_brute_force(spark):
    rng = random.Random(0)
    notices = [text for rule in RULES for text in generate_matching_texts(rule, 2)]
    texts = [
        re.sub(
            " ",
            lambda _: rng.choice([" ", "-", ",\n"]),
            "é ".join(rng.sample(notices, 5)),
        )
        for _ in range(300)
    ]
    rows = [
        *enumerate(map(str.title, texts)),
        (500, random_text(0, 50_000) + " MIT license"),
        *edge_case_rows(),
    ]
    actual = [
        (
            row.doc_id,
            row.n_words,
            sorted(
                (d.first_word, d.last_word, d.rule, d.suppressed)
                for d in row.detections
            ),
        )
        for row in scan_licenses(make_corpus_df(spark, rows)).collect()
    ]
    assert as_multiset(actual) == as_multiset(
        (n, len(split_words(text, True, WORD_PATTERN)), brute_force_matches(text))
        for n, text in rows
    )


def test_match_is_suppressed_only_when_contained_in_higher_priority_match():
    is_suppressed = {
        Match(0, 5, 3): False,
        Match(0, 5, 4): True,
        Match(1, 2, 1): False,
        Match(4, 6, 9): False,
    }
    assert dict(resolve_overlaps(is_suppressed)) == is_suppressed


def test_custom_rules_and_empty_input(spark):
    rules = [Rule("house", "HOUSE rules?", 1.0)]
    assert scan_licenses(
        make_corpus_df(spark, [(1, "House Rules, MIT license")]), rules
    ).first().labels == ["house"]
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no keyword"):
        Rule("house", "house rules", 1.0)


def test_report_base_columns_match_reference_sql(spark, sample_dir, corpus_sql):
    rows = license_report(spark, sample_dir).collect()
    assert as_multiset(row[:6] for row in rows) == as_multiset(
        corpus_sql.sql(get_report_sql("license_report")).fetchall()
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert any(row.labels != row.base_labels for row in rows)
