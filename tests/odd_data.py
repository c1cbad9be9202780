"""Build a copy of the sample tables with edge-case rows added. All edge-case names and values are synthetic."""

from __future__ import annotations

import random
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "a\tb  c",
    " κ, β-x (salt) ",
    "__x__",
    'say "x"',
    "two\nlines (a\nb)",
    "x/y",
    "𝔘",
]
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -0.0]


def _make_variants(
    rows: list[dict], rng: random.Random, n_copies: int, **values_by_column: list
) -> list[dict]:
    """Return copies of random rows, each with one column set to one of its edge-case values."""
    return [
        {**row, column: value}
        for column, values in values_by_column.items()
        for value in values
        for row in rng.choices(rows, k=n_copies)
    ]


def _renumber_entries(rows: list[dict]) -> list[dict]:
    """Reassign `entry_no` so that the rows sort alternately before and after the original entries."""
    return [{**row, "entry_no": (10_000 + i) * (-1) ** i} for i, row in enumerate(rows)]


def _make_edge_case_rows(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    if table_name == "diff_expression":
        return rng.choices(rows, k=500) + _make_variants(
            rows,
            rng,
            40,
            drug=EDGE_CASE_NAMES,
            gene_name=EDGE_CASE_NAMES,
            cell_line=EDGE_CASE_NAMES,
            lfc=[*EDGE_CASE_NUMBERS, 1e39],
            concentration=[None, 0.0, -0.5, 1e-5, 2.5e7],
            plate=[None, 0, -1, 15],
            n_cells_trt=[None],
            exported_at=[None],
        )
    if table_name == "gene_catalogue":
        return [
            {"symbol": symbol, "locus_group": "protein-coding gene"}
            for symbol in EDGE_CASE_NAMES * 2
        ]
    if table_name == "curated_lists":
        return rows
    if table_name == "drug_meta":
        return _renumber_entries(
            _make_variants(
                rows,
                rng,
                1,
                drug=EDGE_CASE_NAMES,
                moa_fine=[None, "", "unknown", 'a, "b"'],
            )
        )
    if table_name == "compounds":
        return _renumber_entries(
            _make_variants(
                rows, rng, 1, compound_id=[None, ""], drug_name=[None, "", " (salt)"]
            )
        )
    if table_name == "viability_matrix":
        return rng.choices(rows, k=3) + _make_variants(
            rows, rng, 1, mdl_0001=EDGE_CASE_NUMBERS, compound_id=["", "unlisted"]
        )
    if table_name == "factor_scores":
        keys = [
            "",
            "_",
            "__",
            "BARE",
            "ONE_CUT",
            *[f"{drug}_0.5_3" for drug in EDGE_CASE_NAMES],
        ]
        factors = ["Factor1", "Factor2", "Factor3", "Other"]
        scores = [
            {"sample_key": key, "factor": f, "score": rng.gauss(0, 2)}
            for key in keys
            for f in factors
        ]
        return scores + [
            {"sample_key": k, "factor": "Void", "score": s}
            for k, s in zip(keys, EDGE_CASE_NUMBERS[:4])
        ]
    if table_name == "factor_weights":
        first_cell_line = min(row["cell_line"] for row in rows)
        sampled_rows = rng.sample(
            [row for row in rows if row["cell_line"] == first_cell_line], 60
        )
        return [
            {**row, "cell_line": "é", "weight": rng.choice(EDGE_CASE_NUMBERS)}
            for row in sampled_rows
        ]
    return []


def write_edge_case_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the study tables from `source_dir` to `target_dir`, adding edge-case rows and randomizing row order."""
    rng = random.Random(7)
    for table_name in (
        "diff_expression gene_id_map gene_catalogue curated_lists drug_meta regulon_edges factor_scores "
        "factor_weights cell_models gene_dependency compounds viability_matrix"
    ).split():
        original = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = original.to_pylist()
        rows = rows + _make_edge_case_rows(table_name, rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)
