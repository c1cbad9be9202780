"""Name normalisation for join keys and the composite sample key.

A drug name has three normalised forms, each derived from the previous one:

* the *clean name* (`clean_drug`) is stored in the tidy table;
* the *drug key* (`drug_key`) joins samples to the drug metadata and to their measurements;
* the *match name* (`match_name`) ignores salt forms, and joins drugs to the literature and to screens.

Clean names are computed for every measurement, so cheap substring checks run first and regexes are
applied only to the few names that need them.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from perturbspark.functions.numbers import as_column, decimal_text

# Upper-case Greek letters that are spelled out in clean drug names.
GREEK_SPELLINGS = {
    "Α": "ALPHA",
    "Β": "BETA",
    "Γ": "GAMMA",
    "Δ": "DELTA",
    "Λ": "LAMBDA",
    "Ω": "OMEGA",
}
ALL_GREEK_SPELLINGS = {
    letter: GREEK_SPELLINGS.get(letter, unicodedata.name(letter).split()[-1])
    for letter in "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"
}

# Control characters that count as whitespace in addition to the space character.
CONTROL_WHITESPACE = "\t\n\f\r"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def _contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(or_, map(text.contains, substrings))


def _propagate_null(name: Column, cleaned: Column) -> Column:
    """Wrap `cleaned` so that Spark evaluates downstream null checks on `name` instead of recomputing `cleaned`."""
    return F.when(name.isNotNull(), F.coalesce(cleaned, F.lit("")))


def _replace_whitespace(text: Column, replacement: str, all_gaps: bool) -> Column:
    """Replace the first whitespace run, or every run if `all_gaps` is set."""
    pattern = r"[ \t\n\f\r]+"
    if all_gaps:
        return F.regexp_replace(text, pattern, replacement)
    return F.regexp_replace(text, f"(?s){pattern}(.*)", f"{replacement}$1")


def spell_greek(name: Column | str, all_letters: bool = False) -> Column:
    """Upper-case a name and spell out the letters in `GREEK_SPELLINGS`, or all Greek letters with `all_letters`."""
    result = F.upper(name)
    for letter, spelling in (
        ALL_GREEK_SPELLINGS if all_letters else GREEK_SPELLINGS
    ).items():
        result = _replace(result, letter, spelling)
    return result


def clean_drug(
    name: Column | str, all_gaps: bool = False, all_letters: bool = False
) -> Column:
    """Upper-case a drug name, spell out Greek letters, and replace the first whitespace run and all commas with `_`.

    For example, `β-x acid, form II` becomes `BETA-X_ACID_ FORM II`.
    """
    name = as_column(name)
    underscored = _replace_whitespace(name, "_", all_gaps)
    normalized = (
        F.when(
            F.octet_length(name) > F.length(name), spell_greek(underscored, all_letters)
        )
        .when(_contains_any(name, " " + CONTROL_WHITESPACE), F.upper(underscored))
        .otherwise(F.upper(name))
    )
    return _propagate_null(name, _replace(normalized, ",", "_"))


def _normalize_whitespace(name: Column, all_gaps: bool) -> Column:
    needs_regex = _contains_any(name, ["  ", *CONTROL_WHITESPACE])
    return F.when(
        needs_regex, _replace_whitespace(F.trim(name), " ", all_gaps)
    ).otherwise(F.trim(name))


def clean_gene(name: Column | str, all_gaps: bool = False) -> Column:
    """Trim and upper-case a gene name, collapsing the first whitespace run to a single space."""
    name = as_column(name)
    return _propagate_null(name, F.upper(_normalize_whitespace(name, all_gaps)))


def replace_slashes(name: Column | str) -> Column:
    """Replace every `/` with `_`, so that a cell line name can be used as a file or directory name."""
    return _replace(as_column(name), "/", "_")


def clean_cell_line(name: Column | str, all_gaps: bool = False) -> Column:
    """Normalise a cell line name as in `clean_gene` and replace slashes: ` line/a1 ` becomes `LINE_A1`."""
    name = as_column(name)
    return _propagate_null(
        name, replace_slashes(F.upper(_normalize_whitespace(name, all_gaps)))
    )


def _to_upper_snake_case(name: Column) -> Column:
    return F.btrim(F.regexp_replace(F.upper(_strip(name)), "[ _]+", "_"), F.lit("_"))


def drug_key(name: Column | str) -> Column:
    """Convert a drug name to its upper snake case join key: ` _abc  def ghi_ ` becomes `ABC_DEF_GHI`."""
    name = as_column(name)
    return _propagate_null(
        name, F.when(name.rlike("[^A-Z]"), _to_upper_snake_case(name)).otherwise(name)
    )


def match_name(name: Column | str) -> Column:
    """Drop parenthesised text, replace `_` with spaces and upper-case: `drug_x_(sodium_salt)` becomes `DRUG X`."""
    base_name = F.regexp_replace(name, r"(?U)\s*\([^)\n]*\)", "")
    return F.upper(_strip(_replace(base_name, "_", " ")))


def short_line_name(full_name: Column | str) -> Column:
    """Strip the tissue suffix from a screened cell line's name: `ABC12_UPPER_TRACT` becomes `ABC12`."""
    return F.substring_index(full_name, "_", 1)


def column_gene(column_name: Column | str) -> Column:
    """Extract the gene symbol from a dependency column name: `kovr1_716622` becomes `KOVR1`."""
    return F.upper(F.regexp_replace(column_name, r"_[^_]*\z", ""))


def sample_key(
    drug: Column | str, concentration: Column | str, plate: Column | str
) -> Column:
    """Build the composite key `drug_concentration_plate`. Null parts become empty strings, so it is never null."""
    parts = (
        as_column(drug),
        decimal_text(concentration),
        as_column(plate).cast("string"),
    )
    return F.concat_ws("_", *[F.coalesce(part, F.lit("")) for part in parts])


def split_sample_key(key: Column | str) -> dict[str, Column]:
    """Parse a `sample_key` into the string columns `drug`, `concentration` and `plate`.

    Drug names may contain underscores, so the key is split on the last two. If there are fewer, the
    parts are filled from the left and the rest are null.
    """
    parts = F.split(key, "_")
    n_drug_parts = F.greatest(F.size(parts) - 2, F.lit(1))
    return {
        "drug": F.array_join(F.slice(parts, 1, n_drug_parts), "_"),
        "concentration": F.get(parts, n_drug_parts),
        "plate": F.get(parts, n_drug_parts + 1),
    }


def sample_drug(key: Column | str) -> Column:
    """Extract the drug key from a sample key."""
    return _to_upper_snake_case(F.regexp_replace(key, r"(?:_[^_]*)?_[^_]*\z", ""))
