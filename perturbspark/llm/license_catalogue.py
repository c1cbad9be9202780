"""Sentence patterns for well-known licence notices, and rules that map sequences of them to licences.

Patterns are matched against normalised sentences: lower case, "licence" respelled as "license", single spaces between
words, and no punctuation except the dots in version numbers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


@dataclass(frozen=True)
class LicenseRule:
    """A rule that maps a sequence of sentence ids to a licence, named by its SPDX identifier where one exists.

    In `sentences`, `a|b` matches either id and a trailing `?` makes a step optional.
    """

    license: str
    category: str
    sentences: str


@dataclass(frozen=True)
class LicenseCatalogue:
    """Sentence patterns keyed by id, and licence rules in priority order.

    Only sentences containing one of the lower-case `keywords` are scanned. `qualifiers` are ids, such as versions,
    that count only when the same sentence also matches a non-qualifier pattern.
    """

    keywords: Sequence[str]
    sentences: Mapping[str, str]
    rules: Sequence[LicenseRule]
    qualifiers: Sequence[str] = ()


_DECLARATION_PREFIX = r"(?:under|license identifier|^license|governed by|subject to) (?:the terms of )?(?:the |an? )?"
_GNU_FAMILIES = {
    "AGPL": (
        "(?:gnu )?affero general public license|(?:gnu )?agpl",
        ("3.0",),
        "copyleft",
    ),
    "LGPL": (
        "(?:gnu )?(?:lesser|library) general public license|(?:gnu )?lgpl",
        ("2.1", "3.0"),
        "weak-copyleft",
    ),
    "GPL": ("(?:gnu )?general public license|(?:gnu )?gpl", ("2.0", "3.0"), "copyleft"),
}
_CC_TERMS = {
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv\\w*(?: works)?",
    "SA": "sa|share ?alike",
}
_CC_FAMILIES = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _creative_commons_pattern(family: str) -> str:
    terms = "".join(f" (?:{_CC_TERMS[term]})" for term in family.split("-")[1:])
    return rf"{_DECLARATION_PREFIX}(?:cc by|creative commons attribution){terms}(?! (?:{'|'.join(_CC_TERMS.values())})\b)"


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    digits = rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"
    return rf"(?:(?:version |v |(?<=gpl )){digits}|(?<!\.){major}\.{minor})(?!\.\d)"


_SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:copyright )?\d{4}",
    "rights-reserved": "all rights reserved",
    "mit-name": f"{_DECLARATION_PREFIX}(?:mit(?: style)? license|mit$|expat license)|^(?:the )?mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "above copyright notice and this permission notice shall be included",
    "isc-name": f"{_DECLARATION_PREFIX}isc(?: license|$)",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "isc-notice": "above copyright notice and this permission notice appear in all copies",
    "bsd-2-name": f"{_DECLARATION_PREFIX}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd-3-name": f"{_DECLARATION_PREFIX}(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "bsd-grant": "redistribution and use in source and binary forms",
    "bsd-source": "redistributions? of source code must retain",
    "bsd-binary": "redistributions? in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features",
    "bsd-endorsement": "be used to endorse or promote products",
    "apache-name": rf"{_DECLARATION_PREFIX}apache(?= (?:software )?license| v | \d)",
    "mpl-name": f"{_DECLARATION_PREFIX}(?:mozilla public license|mpl)",
    **{
        f"{family.lower()}-name": f"{_DECLARATION_PREFIX}(?:{names})"
        for family, (names, _, _) in _GNU_FAMILIES.items()
    },
    **{
        f"cc-{family.lower()}": _creative_commons_pattern(family)
        for family in _CC_FAMILIES
    },
    "cc-zero": f"{_DECLARATION_PREFIX}(?:creative commons )?(?:cc0|cc zero)",
    "unlicense": f"free and unencumbered software released|{_DECLARATION_PREFIX}unlicense",
    "public-domain": "(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "no-warranty": "as is (?:basis )?(?:without|and any express or implied) warrant(?:y|ies)|without any warranty",
}
_QUALIFIER_PATTERNS = {
    **{
        f"version-{version}": _version_pattern(version)
        for version in ("2.0", "2.1", "3.0", "4.0")
    },
    "or-later": "or (?:at your option )?(?:any )?later",
}


def _build_gnu_rules(
    family: str, versions: Sequence[str], category: str
) -> list[LicenseRule]:
    sentence_id = f"{family.lower()}-name"
    return [
        *(
            LicenseRule(
                f"{family}-{v}-or-later",
                category,
                f"{sentence_id} version-{v} or-later",
            )
            for v in versions
        ),
        *(
            LicenseRule(f"{family}-{v}-only", category, f"{sentence_id} version-{v}")
            for v in versions
        ),
        LicenseRule(family, category, sentence_id),
    ]


def _build_creative_commons_rules(family: str, category: str) -> list[LicenseRule]:
    sentence_id = f"cc-{family.lower()}"
    versioned_rules = [
        LicenseRule(f"CC-{family}-{v}", category, f"{sentence_id} version-{v}")
        for v in _CC_VERSIONS
    ]
    return [*versioned_rules, LicenseRule(f"CC-{family}", category, sentence_id)]


_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd-grant bsd-source bsd-binary bsd-endorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd-3-name"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd-2-name"),
    LicenseRule("MIT", "permissive", "mit-grant mit-notice"),
    LicenseRule("MIT-0", "permissive", "mit-grant no-warranty"),
    LicenseRule("MIT", "permissive", "mit-name"),
    LicenseRule("ISC", "permissive", "isc-grant isc-notice"),
    LicenseRule("0BSD", "permissive", "isc-grant"),
    LicenseRule("ISC", "permissive", "isc-name"),
    LicenseRule("Apache-2.0", "permissive", "apache-name version-2.0"),
    LicenseRule("Apache", "permissive", "apache-name"),
    LicenseRule("MPL-2.0", "weak-copyleft", "mpl-name version-2.0"),
    LicenseRule("MPL", "weak-copyleft", "mpl-name"),
    *(
        rule
        for family, (_, versions, category) in _GNU_FAMILIES.items()
        for rule in _build_gnu_rules(family, versions, category)
    ),
    *(
        rule
        for family, category in _CC_FAMILIES.items()
        for rule in _build_creative_commons_rules(family, category)
    ),
    LicenseRule("CC0-1.0", "public-domain", "public-domain? cc-zero"),
    LicenseRule("Unlicense", "public-domain", "unlicense public-domain?"),
    LicenseRule("Public-Domain", "public-domain", "public-domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights-reserved"),
)

_KEYWORDS = (
    "licen copyright © (c) reserved permission redistribution advertising endorse warrant under governed subject "
    "domain unencumbered"
).split()

KNOWN_LICENSES = LicenseCatalogue(
    _KEYWORDS,
    _SENTENCE_PATTERNS | _QUALIFIER_PATTERNS,
    _RULES,
    tuple(_QUALIFIER_PATTERNS),
)
