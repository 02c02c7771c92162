"""Rule-based licence detection, with no Python UDFs or shuffles.

Based on German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification
of Source Code Files" (2010). Each text is split into sentences, each normalised sentence is mapped
to the IDs of the patterns it matches, and ordered rules are matched against that ID sequence.
"""

from __future__ import annotations

import functools
import operator
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    RULES,
    SENTENCES,
    LicenseRule,
)

# Matches terminal punctuation (except in "v." for "version") or a blank line. A single line break
# does not end a sentence, since licence headers are hard-wrapped.
SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n\r?\n"

# Placeholder ID for an unrecognised sentence, which prevents rules from matching across it.
UNKNOWN = "_"


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Add columns for the licences declared in each row's full ``text``.

    ``license_sentences`` lists the matched sentence IDs and ``licenses`` the distinct licences,
    both in order of appearance. ``license`` is the most restrictive one, with ties broken by name,
    and ``license_category`` is its category. Bare mentions and negated grants are ignored. ``cues``
    are prefilter keywords, so every match of ``patterns`` must contain one.

    Texts without a licence, including null and empty texts, get two empty arrays and two nulls.
    Rows are scanned independently. Input columns are preserved, except that those four are
    overwritten if present.
    """
    sentence_ids = _identify_sentences(F.lower("text"), patterns, cues)
    annotated = docs.withColumn("license_sentences", sentence_ids)
    annotated = annotated.withColumn(
        "licenses", _match_rules(F.col("license_sentences"), rules)
    )

    ranks = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    ranked_licenses = sorted(ranks, key=lambda name: (ranks[name], name))
    category_by_license = F.map_from_arrays(
        F.lit(ranked_licenses),
        F.lit([CATEGORIES[ranks[name]] for name in ranked_licenses]),
    )
    most_restrictive = F.get(F.array_intersect(F.lit(ranked_licenses), "licenses"), 0)
    return annotated.withColumns(
        {
            "license_sentences": F.array_remove("license_sentences", UNKNOWN),
            "license": most_restrictive,
            "license_category": F.try_element_at(category_by_license, most_restrictive),
        }
    )


def _identify_sentences(
    text: Column, patterns: Mapping[str, str], cues: Sequence[str]
) -> Column:
    """Return the sentence IDs of a lower-case text, or an empty array if it has no keyword."""

    def has_keyword(col: Column) -> Column:
        return functools.reduce(
            operator.or_, (col.contains(keyword) for keyword in cues)
        )

    def match_patterns(normalised: Column) -> Column:
        # Lines without terminal punctuation are not split, so a sentence may match several patterns.
        positions = (
            F.struct(
                F.regexp_instr(normalised, F.lit(rf"\b(?:{pattern})\b")), F.lit(name)
            )
            for name, pattern in patterns.items()
        )
        matches = F.sort_array(
            F.filter(F.array(*positions), lambda position: position["col1"] > 0)
        )
        return _evaluate_once(
            matches["col2"], lambda names: F.when(F.size(names) > 0, names)
        )

    def classify_sentence(sentence: Column) -> Column:
        matched_ids = F.when(
            has_keyword(sentence), _evaluate_once(_normalise(sentence), match_patterns)
        )
        # Fragments without letters, such as clause numbers, do not count as sentences.
        placeholder = F.when(sentence.rlike(r"\p{L}"), F.array(F.lit(UNKNOWN)))
        return F.coalesce(matched_ids, placeholder, F.array())

    def split_and_classify(text: Column) -> Column:
        sentence_ids = F.flatten(
            F.transform(F.split(text, SENTENCE_END), classify_sentence)
        )
        return F.when(has_keyword(text), sentence_ids).otherwise(F.array())

    return _evaluate_once(text, split_and_classify)


def _normalise(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    return F.replace(words, F.lit("licence"), F.lit("license"))


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Find licences by encoding the IDs as ``<a><b>`` and replacing each rule's matches in order."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for rule in rules:
        pattern = "".join(
            f"(?:<{re.escape(token.rstrip('?'))}>)" + "?" * token.endswith("?")
            for token in rule.sequence.split()
        )
        sequence = F.regexp_replace(sequence, pattern, f"[{rule.license}]")
    matched = F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[(.*?)\]")))
    return F.when(
        F.exists(sentence_ids, lambda name: name != UNKNOWN), matched
    ).otherwise(F.array())


def _evaluate_once(value: Column, func) -> Column:
    """Apply ``func``, evaluating ``value`` once. Spark skips subexpression elimination in lambdas."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)
