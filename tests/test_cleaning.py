"""Tests for cleaning raw rows into the tidy table and for the related audit reports."""

import json
import math
from math import inf, nan

import pyarrow.parquet as pq
import pytest

from perturbspark import Study
from perturbspark.operators import audit, cleaning
from perturbspark.operators.joins import keep_listed
from perturbspark.plans import audits
from perturbspark.sources.schemas import EXPRESSION, GENE_ID_MAP
from tests.support import assert_same_table, index_by_key, to_sorted_rows, run_sql


def make_measurement(drug="d", gene="G1", lfc=1.0, line="l", dose=0.5, plate=1):
    return drug, gene, lfc, line, dose, plate, 10, 20


def test_prepare_keeps_valid_rows_and_drops_invalid_rows(table):
    valid_rows = [
        make_measurement("mapped", "ID1"),
        make_measurement("mapped once", "ID2"),
        make_measurement("overflow", lfc=1e39),
        make_measurement("infinite", lfc=inf),
        make_measurement(None, dose=None),
    ]
    invalid_rows = [
        make_measurement(gene="g1"),
        make_measurement(gene="G2"),
        make_measurement(gene=None),
        make_measurement(lfc=None),
        make_measurement(line=None),
        make_measurement(line=" bad/1"),
        make_measurement(plate=15),
        make_measurement(plate=None),
    ]
    id_map = table([("ID1", "C9orf1"), ("ID2", "G2"), ("G2", "NONCODING")], GENE_ID_MAP)
    gene_lookup = cleaning.build_gene_lookup(
        id_map, table([("G1",), ("G1",), ("G2",), ("C9orf1",)], "symbol string")
    )
    tidy = cleaning.prepare(
        table(valid_rows + invalid_rows, EXPRESSION),
        gene_lookup,
        table([("BAD_1",)], "name string"),
    )
    assert index_by_key(tidy.select("sample_key", "gene", "lfc")) == {
        "MAPPED_0.5_1": ("C9ORF1", 1),
        "MAPPED_ONCE_0.5_1": ("G2", 1),
        "OVERFLOW_0.5_1": ("G1", None),
        "INFINITE_0.5_1": ("G1", inf),
        "__1": ("G1", 1),
    }


def test_prepare_matches_stepwise_transforms(spark, odd_data):
    study = Study(spark, odd_data)
    stepwise = (
        study.shards.transform(cleaning.select_plates)
        .transform(cleaning.remap_ids, study.gene_id_map)
        .transform(keep_listed, "gene_name", study.coding_symbols)
        .transform(cleaning.normalize, study.blocked_lines)
        .transform(cleaning.to_tidy)
    )
    assert_same_table(study.tidy, stepwise)


def test_cleaning_losses_quarantines_all_dropped_rows(spark, sample_data, tmp_path):
    losses = audits.cleaning_losses(spark, sample_data, tmp_path)
    dropped_counts = (
        spark.read.parquet(f"{tmp_path}/dropped").groupBy("plate", "outcome").count()
    )
    assert to_sorted_rows(dropped_counts) == to_sorted_rows(
        losses.filter("outcome <> 'kept'")
    )


def test_null_and_empty_names_count_as_duplicates(table):
    rows = [make_measurement(None), make_measurement(""), make_measurement(" ")]
    rows += [make_measurement(dose=None), make_measurement(dose=None, lfc=nan)]
    assert to_sorted_rows(audit.count_duplicates(table(rows, EXPRESSION))) == [(5, 2)]


def test_summaries_return_zeros_for_empty_input(table):
    empty_df = table([], EXPRESSION)
    assert to_sorted_rows(audit.count_duplicates(empty_df)) == [(0, 0)]
    assert to_sorted_rows(audit.dataset_report(empty_df)) == [(0, 0, 0, [])]
    assert to_sorted_rows(audit.profile_tidy(cleaning.to_tidy(empty_df))) == [(0,) * 7]


def test_plate_estimates_are_within_five_percent(spark, odd_data):
    exact = run_sql(
        """SELECT plate, count(*), count(DISTINCT drug), count(DISTINCT gene_name), count(DISTINCT cell_line),
            count(DISTINCT (drug, concentration, cell_line, gene_name)) FROM diff_expression GROUP BY plate""",
        odd_data,
    )
    estimates = index_by_key(audits.approx_plate_profile(spark, odd_data))
    assert len(estimates) == exact.num_rows
    for plate, n_rows, *distinct_counts in map(dict.values, exact.to_pylist()):
        assert estimates[plate][0] == n_rows
        assert estimates[plate][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_quantile_estimates_are_within_rank_error_bound(spark, odd_data):
    exact = run_sql(
        """SELECT cell_line, list_sort(list(lfc)) FROM diff_expression
            WHERE isfinite(lfc) AND cell_line IS NOT NULL GROUP BY cell_line""",
        odd_data,
    )
    estimates = index_by_key(audits.approx_lfc_quantiles(spark, odd_data))
    assert len(estimates) == exact.num_rows
    for cell_line, values in map(dict.values, exact.to_pylist()):
        n, *quantiles = estimates[cell_line]
        assert n == len(values)
        for level, estimate in zip(audit.QUANTILE_LEVELS.values(), quantiles):
            min_rank = math.floor((level - 0.001) * n)
            max_rank = math.ceil((level + 0.001) * n) + 1
            assert (
                values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]
            )
