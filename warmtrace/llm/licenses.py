"""Scanning texts for licence statements, with SQL functions alone and within each row.

A signature's regular expression runs only on a text that has all its keywords, so most texts meet none. It runs on the
words with their numbers attached, as in ``mit#7 license#8``, so that each match tells where it stands.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from warmtrace.llm.corpus import select_texts
from warmtrace.llm.license_rules import SIGNATURES, Signature
from warmtrace.operators.columns import evaluate_once

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULES_SCHEMA = """array<struct<
    rule: int, label: string, pattern: string, priority: int, confidence: double, regex: string, keywords: array<string>
>>"""


def _numbered_regex(pattern: str) -> str:
    words = pattern.replace("~", "(?:[^#]+ ){0,6}?")
    return "(?<![^ ])" + f"(?:{words}) ".replace(" ", r"(?:#\d+ )")


def _build_rules_column(signatures: Sequence[Signature]) -> Column:
    rules = [
        asdict(signature)
        | {
            "rule": at,
            "regex": _numbered_regex(signature.pattern),
            "keywords": signature.keywords(),
        }
        for at, signature in enumerate(signatures)
    ]
    return from_json(lit(json.dumps(rules)), _RULES_SCHEMA)


def _find_detections(rule: Column) -> Column:
    def detection(match: Column) -> Column:
        return struct(
            regexp_extract(match, r"#(\d+) ", 1).cast("long").alias("first_word"),
            regexp_extract(match, r"#(\d+) $", 1).cast("long").alias("last_word"),
            *(
                rule[name].alias(name)
                for name in ("rule", "label", "pattern", "priority", "confidence")
            ),
        )

    return transform(regexp_extract_all("numbered", rule.regex, 0), detection)


def _suppresses(rival: Column, own: Column) -> Column:
    overlaps = (rival.first_word <= own.last_word) & (own.first_word <= rival.last_word)
    contains = (rival.first_word <= own.first_word) & (own.last_word <= rival.last_word)
    precedes = (
        (rival.first_word < own.first_word)
        | (own.last_word < rival.last_word)
        | (rival.rule < own.rule)
    )
    return overlaps & (
        (rival.priority > own.priority)
        | (rival.priority == own.priority) & contains & precedes
    )


def _flag_suppressed(own: Column, at: Column) -> Column:
    found, reach = col("found"), col("reach")
    nearby = sequence(greatest(at - reach, lit(0)), least(at + reach, size(found) - 1))
    return own.withField(
        "suppressed", exists(nearby, lambda other: _suppresses(found[other], own))
    )


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score``.

    ``detections`` lists every match in text order, with ``first_word`` and ``last_word`` (from 0), its signature and
    whether it is ``suppressed``: by an overlapping one of higher priority, or by one of equal priority that contains
    it. Of two with the same words and priority, the earlier signature stands. ``labels`` are those of the standing
    detections, distinct and sorted, and ``score`` is their highest confidence.

    A text without matches, such as a null or empty one, has empty lists and scores 0. Null ids and repeated rows are
    scanned like any other, and an empty table gives an empty one. A very long text is held whole by one task, at a few
    times its size.
    """
    keywords = sorted(
        {word for signature in signatures for word in signature.keywords()}
    )
    gated = F.filter(
        _build_rules_column(signatures),
        lambda rule: forall(rule.keywords, lambda w: array_contains("present", w)),
    )
    numbered = array_join(
        transform("words", lambda word, at: concat(word, lit("#"), at, lit(" "))), ""
    )
    longest = array_max(
        transform("found", lambda found: found.last_word - found.first_word + 1)
    )
    standing = F.filter(
        "detections", lambda found: ~found.suppressed & found.label.isNotNull()
    )
    steps = {
        "words": regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0),
        "present": array_intersect("words", split(lit(" ".join(keywords)), " ")),
        "gated": gated,
        "numbered": when(size("gated") > 0, numbered),
        "found": sort_array(flatten(transform("gated", _find_detections))),
        # At most one match of each rule begins at a word, so overlapping ones are no further apart in the list.
        "reach": (size("gated") * longest).cast("int"),
        "detections": transform("found", _flag_suppressed),
    }
    rows = select_texts(documents)
    for name, value in steps.items():
        rows = rows.withColumn(name, evaluate_once(value))
    return rows.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        "detections",
        sort_array(array_distinct(standing.label)).alias("labels"),
        coalesce(array_max(standing.confidence), lit(0.0)).alias("score"),
    )
