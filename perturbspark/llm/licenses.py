"""Licence detection by sentence matching (German, Manabe and Inoue 2010).

Each text is split into sentences. Those containing a licence keyword are normalised and tagged with the ids of the
patterns they match. Rules then match sequences of ids in priority order. A rule consumes the ids it matches, so a
three-clause BSD licence is not also reported as the two-clause one it begins with.

The scan is a single projection of built-in expressions and needs no shuffle.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perturbspark.llm.license_catalogue import (
    CATEGORIES,
    KNOWN_LICENSES,
    LicenseCatalogue,
    LicenseRule,
)

UNKNOWN, GAP = "unknown", "gap"
MAX_SENTENCES_BETWEEN = 2

_SENTENCE_END_PATTERN = r"[.!?](?<!\b(?:v|ver|inc|ltd|co|corp|e\.g|i\.e)\.)[\"')]*+(?:\s|$)|\n[^\p{L}\p{N}\n]*+\n"
_NORMALISATIONS = (
    (r"©|\(c\)", " copyright "),
    ("licence", "license"),
    (r"(gpl|\b)v(?=\d)", "$1 v "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
)
_NEGATION_PATTERN = r"\b(?:not|never|no longer|isn t) (?:be |been )?(?:licensed|released|distributed|available|published) under\b"
_LICENSE_MENTION_PATTERN = (
    r"\b(?:licensed (?:under|to)|(?:released|distributed|available|published) under (?:\S+ ){0,8}license"
    r"|license identifier)\b"
)
# Notices often open with "Copyright ... All rights reserved", which adds no restriction beyond the licence's terms.
_COPYRIGHT_LINES_PATTERN = r"(?: copyright rights-reserved){0,100}"


def scan_licenses(
    docs: DataFrame, catalogue: LicenseCatalogue = KNOWN_LICENSES
) -> DataFrame:
    """Return `doc_id`, `license`, `category`, `licenses` and `sentence_ids` for each row of `docs` (`doc_id`, `text`).

    `licenses` lists the distinct licences declared anywhere in the text, in order of appearance. `license` is the most
    restrictive, with ties going to the first, and `category` is its category. If no licence is detected, the category
    is `unknown` when the text mentions terms that no rule matches, and `none` otherwise, including for null or empty
    text. `sentence_ids` lists the matched patterns. Null and duplicate document ids are passed through unchanged, and
    empty input returns an empty result.
    """
    lowercased = docs.select(
        "doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text")
    )
    candidates = lowercased.select(
        "doc_id",
        _extract_license_sentences(F.col("text"), catalogue).alias("sentences"),
    )
    tagged = candidates.select(
        "doc_id", _tag_sentences(F.col("sentences"), catalogue).alias("sentences")
    )
    flattened = tagged.select(
        "doc_id", _flatten_sentence_ids(F.col("sentences")).alias("sentence_ids")
    )
    matched = flattened.withColumn(
        "licenses", _match_rules(F.col("sentence_ids"), catalogue)
    )

    ranks = {rule.license: CATEGORIES.index(rule.category) for rule in catalogue.rules}
    rank_map = F.map_from_arrays(F.lit(list(ranks)), F.lit(list(ranks.values())))
    ranked = matched.withColumn(
        "rank", F.array_max(F.transform("licenses", lambda name: rank_map[name]))
    )
    strictest = F.get(
        F.filter("licenses", lambda name: rank_map[name] == F.col("rank")), 0
    )
    has_terms = F.exists(
        "sentence_ids",
        lambda sentence_id: (sentence_id == UNKNOWN) | sentence_id.endswith("-grant"),
    )
    category = F.coalesce(
        F.get(F.lit(list(CATEGORIES)), "rank"),
        F.when(has_terms, UNKNOWN).otherwise("none"),
    )
    return ranked.select(
        "doc_id",
        strictest.alias("license"),
        category.alias("category"),
        "licenses",
        "sentence_ids",
    )


def _extract_license_sentences(text: Column, catalogue: LicenseCatalogue) -> Column:
    """Return the index (`number`) and normalised text (`words`) of each sentence that contains a keyword."""

    def has_keyword(column: Column) -> Column:
        return reduce(
            lambda acc, keyword: acc | column.contains(keyword),
            catalogue.keywords,
            F.lit(False),
        )

    def normalise_candidate(sentence: Column, index: Column) -> Column:
        normalised = reduce(
            lambda acc, step: F.regexp_replace(acc, *step), _NORMALISATIONS, sentence
        )
        return F.when(
            has_keyword(sentence),
            F.struct(index.alias("number"), F.trim(normalised).alias("words")),
        )

    sentences = F.when(
        has_keyword(text), F.split(text, _SENTENCE_END_PATTERN)
    ).otherwise(F.array())
    return F.array_compact(F.transform(sentences, normalise_candidate))


def _tag_sentences(sentences: Column, catalogue: LicenseCatalogue) -> Column:
    """Tag each sentence with its matching pattern `ids` in order of appearance, and drop sentences with none."""

    def add_pattern_ids(sentence: Column) -> Column:
        words = sentence["words"]
        matches = [
            F.struct(
                F.regexp_instr(words, F.lit(rf"\b(?:{pattern})\b")).alias("at"),
                F.lit(name).alias("name"),
            )
            for name, pattern in catalogue.sentences.items()
        ]
        matched_ids = F.sort_array(
            F.filter(F.array(*matches), lambda match: match["at"] > 0)
        )["name"]
        return sentence.withField(
            "ids",
            F.when(words.rlike(_NEGATION_PATTERN), F.array()).otherwise(matched_ids),
        )

    def drop_standalone_qualifiers(sentence: Column) -> Column:
        fallback = F.when(
            sentence["words"].rlike(_LICENSE_MENTION_PATTERN), F.array(F.lit(UNKNOWN))
        ).otherwise(F.array())
        has_non_qualifier = F.exists(
            sentence["ids"],
            lambda sentence_id: ~sentence_id.isin(*catalogue.qualifiers),
        )
        return sentence.withField(
            "ids", F.when(has_non_qualifier, sentence["ids"]).otherwise(fallback)
        )

    tagged = F.transform(
        F.transform(sentences, add_pattern_ids), drop_standalone_qualifiers
    )
    return F.filter(tagged, lambda sentence: F.size(sentence["ids"]) > 0)


def _flatten_sentence_ids(sentences: Column) -> Column:
    """Flatten the ids into one array, inserting `GAP` between sentences too far apart to belong to one notice."""

    def prepend_gap_marker(sentence: Column, index: Column) -> Column:
        has_gap = (
            sentence["number"] - F.get(sentences, index - 1)["number"]
            > MAX_SENTENCES_BETWEEN + 1
        )
        return F.when(has_gap, F.array_prepend(sentence["ids"], GAP)).otherwise(
            sentence["ids"]
        )

    return F.flatten(F.transform(sentences, prepend_gap_marker))


def _rule_pattern(rule: LicenseRule) -> str:
    def build_step_pattern(step: str) -> str:
        alternatives = "|".join(map(re.escape, step.removesuffix("?").split("|")))
        return f"(?: (?:{alternatives})(?= )){'?' if step.endswith('?') else ''}"

    return _COPYRIGHT_LINES_PATTERN + "".join(
        map(build_step_pattern, rule.sentences.split())
    )


def _match_rules(sentence_ids: Column, catalogue: LicenseCatalogue) -> Column:
    sequence = F.concat(F.lit(" "), F.array_join(sentence_ids, " "), F.lit(" "))
    for rule in catalogue.rules:
        sequence = F.regexp_replace(sequence, _rule_pattern(rule), f" <{rule.license}>")
    licenses = F.array_distinct(F.regexp_extract_all(sequence, F.lit("<([^>]+)>")))
    return F.when(F.size(sentence_ids) > 0, licenses).otherwise(F.array())
