"""Detect licenses and rights notices using prioritized regex rules.

A vectorized prefilter checks all words in a batch against the rule keywords, so each rule's regex runs
only on the few texts that contain one of its keywords. A match contained within the match of a
higher-priority rule is suppressed: "CC BY-NC" is not also labeled "CC BY".

The scan is map-only and requires no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from baleyard.llm.license_rules import CONFIDENCE_TIERS
from baleyard.llm.runtime import select_texts
from baleyard.llm.words import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    fast_isin,
    chunk_batches,
)

_KEYWORD_RE = re.compile(r"[0-9]*[A-Z][A-Z0-9]*")
_SEPARATORS_TO_SPACES = bytes(
    byte if is_word_byte else 32 for byte, is_word_byte in enumerate(LETTERS_AND_DIGITS)
)

_DETECTION_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "rule": pa.int32(),
        "label": pa.string(),
        "confidence": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "detections": pa.list_(_DETECTION_TYPE),
    }
)


@dataclass(frozen=True)
class Rule:
    """A license detection rule. See ``baleyard.llm.license_rules`` for the pattern syntax."""

    label: str
    pattern: str
    confidence: float

    def __post_init__(self):
        if not self.keywords:
            raise ValueError(f"{self.pattern!r} has no keyword in capitals")

    @cached_property
    def keywords(self) -> set[str]:
        return {keyword.lower() for keyword in _KEYWORD_RE.findall(self.pattern)}

    @cached_property
    def expression(self) -> re.Pattern:
        """The compiled whole-word regex. Expects text with a space before and after each word."""
        return re.compile(
            f" (?:{_KEYWORD_RE.sub(lambda keyword: keyword[0].lower(), self.pattern)})(?= )"
        )


class Match(NamedTuple):
    first_word: int
    last_word: int
    rule: int


RULES = tuple(
    Rule(label, pattern, confidence)
    for tier, confidence in CONFIDENCE_TIERS
    for label, pattern in tier
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each row and return its ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each
    detection has zero-based ``first_word`` and ``last_word`` offsets, a ``rule`` index into ``rules``
    (lower means higher priority), that rule's ``label`` and ``confidence``, and a ``suppressed`` flag.
    ``labels`` holds the sorted, distinct labels of unsuppressed detections, and ``score`` is their maximum
    confidence, or 0 if there are none. For identical spans, the earlier rule takes precedence.

    Null and empty texts have no words, and long texts are not truncated. Rows are processed independently,
    so null and duplicate ids pass through. Empty input returns an empty DataFrame.
    """

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules_by_keyword = _index_rules_by_keyword(rules)
        keyword_hashes = np.array(list(rules_by_keyword), np.uint64)
        for batch in chunk_batches(batches):
            words = TokenizedTexts(batch["text"], LETTERS_AND_DIGITS, lower=True)
            keyword_hits = words.hashes.where(
                fast_isin(words.hashes.values, keyword_hashes)
            )
            candidate_rule_ids = (
                {
                    rule_id
                    for keyword_hash in set(row_hits.tolist())
                    for rule_id in rules_by_keyword[keyword_hash]
                }
                for row_hits in keyword_hits
            )
            detections = [
                _detect_licenses(words, row, rules, rule_ids) if rule_ids else []
                for row, rule_ids in enumerate(candidate_rule_ids)
            ]
            yield pa.record_batch(
                [batch["doc_id"], words.hashes.sizes, detections], _SCAN_RESULT_SCHEMA
            )

    unsuppressed = F.filter("detections", lambda detection: ~detection.suppressed)
    return (
        select_texts(docs)
        .mapInArrow(scan_partition, from_arrow_schema(_SCAN_RESULT_SCHEMA))
        .select(
            "*",
            F.sort_array(F.array_distinct(unsuppressed.label)).alias("labels"),
            F.coalesce(F.array_max(unsuppressed.confidence), F.lit(0.0)).alias("score"),
        )
    )


def _index_rules_by_keyword(rules: Sequence[Rule]) -> dict[int, list[int]]:
    """Build an inverted index from each keyword hash to the indices of the rules that use the keyword."""
    pairs = [
        (keyword, rule_id)
        for rule_id, rule in enumerate(rules)
        for keyword in rule.keywords
    ]
    keyword_hashes = TokenizedTexts(
        pa.array([keyword for keyword, _ in pairs], pa.string())
    ).hashes.values
    rules_by_keyword = defaultdict(list)
    for keyword_hash, (_, rule_id) in zip(keyword_hashes.tolist(), pairs):
        rules_by_keyword[keyword_hash].append(rule_id)
    return rules_by_keyword


def _detect_licenses(
    words: TokenizedTexts, row: int, rules: Sequence[Rule], rule_ids: Iterable[int]
) -> list[tuple]:
    content = words.content[words.text_bounds[row] : words.text_bounds[row + 1]]
    text = b" ".join(
        [b"", *content.translate(_SEPARATORS_TO_SPACES).split(), b""]
    ).decode(errors="replace")
    spans = [
        (*match.span(), rule_id)
        for rule_id in rule_ids
        for match in rules[rule_id].expression.finditer(text)
    ]
    if not spans:
        return []
    space_offsets = np.flatnonzero(
        np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" ")
    )
    matches = (
        Match(
            int(space_offsets.searchsorted(start)),
            int(space_offsets.searchsorted(end)) - 1,
            rule_id,
        )
        for start, end, rule_id in spans
    )
    return [
        (*m, rules[m.rule].label, rules[m.rule].confidence, is_suppressed)
        for m, is_suppressed in resolve_overlaps(matches)
    ]


def resolve_overlaps(matches: Iterable[Match]) -> Iterator[tuple[Match, bool]]:
    """Yield ``(match, is_suppressed)`` in text order, flagging matches inside a higher-priority match."""
    active_matches: list[Match] = []
    for match in sorted(
        matches, key=lambda match: (match.first_word, -match.last_word, match.rule)
    ):
        active_matches = [
            other for other in active_matches if other.last_word >= match.first_word
        ]
        yield (
            match,
            any(
                other.last_word >= match.last_word and other.rule < match.rule
                for other in active_matches
            ),
        )
        active_matches.append(match)
