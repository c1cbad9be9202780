"""Tests for name normalization, numeric helpers and labels."""

import re
from math import inf, isnan, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perturbspark.functions import labels, names
from perturbspark.functions.distributions import t_two_sided
from perturbspark.functions.numbers import (
    decimal_text,
    finite_or_null,
    nan_to_null,
    safe_float,
)


@pytest.fixture(scope="module")
def evaluate(table):
    def apply(column_fn, values, data_type="string"):
        return [
            row[0]
            for row in table([(v,) for v in values], f"v {data_type}")
            .select(column_fn(F.col("v")))
            .collect()
        ]

    return apply


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            names.clean_drug,
            {
                "β-lapachone": "BETA-LAPACHONE",
                "κ agonist": "Κ_AGONIST",
                "a b c": "A_B C",
                "1,2-diol": "1_2-DIOL",
            },
        ),
        (
            lambda name: names.clean_drug(name, all_gaps=True, all_letters=True),
            {"κ λ\tς": "KAPPA_LAMBDA_SIGMA"},
        ),
        (
            names.clean_gene,
            {" c9orf1 ": "C9ORF1", "a  b  c": "A B  C", "\tx": " X", "  ": ""},
        ),
        (names.clean_cell_line, {" line/a1 ": "LINE_A1"}),
        (
            names.drug_key,
            {" _abc  def ghi_ ": "ABC_DEF_GHI", " a\tb\n": "A\tB", "_": ""},
        ),
        (
            names.match_name,
            {
                "DRUGX_(SODIUM_SALT)": "DRUGX",
                "a (b) c (d": "A C (D",
                "a (b\nc)": "A (B\nC)",
            },
        ),
        (names.short_line_name, {"AB1_UPPER_TRACT": "AB1", "AB1": "AB1"}),
        (names.column_gene, {"hla_a_3105": "HLA_A", "plain": "PLAIN"}),
    ],
)
def test_name_normalization(evaluate, function, expected):
    assert evaluate(function, [*expected, None]) == [*expected.values(), None]


def plain_forms(name):
    drug = name.upper().translate(str.maketrans(names.GREEK_SPELLINGS))
    gene = re.sub(r"[ \t\n\f\r]+", " ", name.strip(" "), count=1).upper()
    return [
        re.sub(r"[ \t\n\f\r]+", "_", drug, count=1).replace(",", "_"),
        gene,
        gene.replace("/", "_"),
        "_".join(re.findall("[^ _]+", name.strip().upper())),
        "".join(re.split(r"\s*\([^\n)]*\)", name)).replace("_", " ").strip().upper(),
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aZß1 \t\n\r\f\v  _,/()βκ$\\", max_size=10), min_size=60, max_size=60
    )
)
def test_optimized_normalizers_match_python_reference(evaluate, raw_names):
    normalizers = (
        names.clean_drug,
        names.clean_gene,
        names.clean_cell_line,
        names.drug_key,
        names.match_name,
    )
    assert evaluate(
        lambda v: F.array([normalize(v) for normalize in normalizers]), raw_names
    ) == list(map(plain_forms, raw_names))


def test_sample_key_round_trip(table):
    samples = table(
        [("A_B", 0.05, 7), ("A", None, 7), (None, 0.0005, None)],
        "drug string, dose float, plate int",
    )
    sample_keys = samples.select(names.sample_key("drug", "dose", "plate").alias("key"))
    assert list(
        map(tuple, sample_keys.withColumns(names.split_sample_key("key")).collect())
    ) == [
        ("A_B_0.05_7", "A_B", "0.05", "7"),
        ("A__7", "A", "", "7"),
        ("_0.0005_", "", "0.0005", ""),
    ]


def test_split_sample_key_pads_missing_trailing_parts_with_null(evaluate):
    parts = evaluate(
        lambda key: F.array(*names.split_sample_key(key).values()), ["A", "A_1", ""]
    )
    assert parts == [["A", None, None], ["A", "1", None], ["", None, None]]


def test_decimal_text_uses_shortest_positional_notation(evaluate):
    rng = np.random.default_rng(0)
    values = np.float32(
        [
            0.0005,
            0.001,
            5,
            0,
            1e7,
            -1e-9,
            *10 ** rng.uniform(-20, 7, 5000),
            *2.0 ** np.arange(-30, 24),
        ]
    )
    expected = [np.format_float_positional(value, trim="0") for value in values]
    formatted = evaluate(decimal_text, values.tolist(), "float")
    assert formatted[:6] == [
        "0.0005",
        "0.001",
        "5.0",
        "0.0",
        "10000000.0",
        "-0.000000001",
    ]
    assert np.array_equal(np.float32(formatted), values)
    assert list(map(len, formatted)) == list(map(len, expected))


def test_safe_float_nulls_only_overflowing_or_unparseable_values(evaluate):
    cast_values = evaluate(safe_float, [0.1, 1e39, -1e300, inf, None, nan], "double")
    assert cast_values[:5] == [np.float32(0.1), None, None, inf, None] and isnan(
        cast_values[5]
    )
    assert evaluate(safe_float, ["0.5", "n/a"]) == [0.5, None]


def test_converts_non_finite_values_to_null(evaluate):
    values = [1.0, nan, -inf, None]
    assert evaluate(nan_to_null, values, "double") == [1.0, None, -inf, None]
    assert evaluate(finite_or_null, values, "double") == [1.0, None, None, None]


def test_labels_use_strict_thresholds(evaluate):
    assert evaluate(labels.stars, [0.0009, 0.001, 0.01, 0.05, None], "double") == [
        "***",
        "**",
        "*",
        None,
        None,
    ]
    assert evaluate(labels.verdict, [0.049, 0.05, None], "double") == [
        "Significative",
        *["No significative"] * 2,
    ]
    assert evaluate(labels.direction, [0.1, 0.0], "double") == ["positive", "negative"]
    assert evaluate(labels.round_stat, [0.03125, 0.09375], "double") == [0.0312, 0.0938]
    assert evaluate(
        lambda v: labels.selectivity_index(F.lit(-1.0), v), [-0.4], "double"
    ) == pytest.approx([-1.2])


def test_p_value_is_null_only_when_test_is_undefined(evaluate):
    def compute_p_value(degrees_of_freedom):
        return t_two_sided(F.lit(1.0), degrees_of_freedom)

    assert evaluate(compute_p_value, [1.0, 0.0, nan, None], "double") == [
        pytest.approx(0.5),
        None,
        None,
        None,
    ]
    with pytest.raises(Exception, match="no p-value could be computed"):
        evaluate(compute_p_value, [inf], "double")
