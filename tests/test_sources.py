"""Tests for readers, writers and versioned outputs."""

import json
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from perturbspark import Inputs, Study
from perturbspark.errors import (
    InvalidInputError,
    MissingInputError,
    OutputExistsError,
    SettingsError,
)
from perturbspark.operators.reshape import union_by_name
from perturbspark.plans.ingest import (
    ingest_screen_text,
    load_dependency_matrix,
    load_gene_catalogue,
)
from perturbspark.sources import schemas
from perturbspark.sources.delimited import read_delimited, write_report
from perturbspark.sources.keyed import KeyedTable
from perturbspark.sources.parquet import read_shards, write_table
from perturbspark.sources.versions import VersionedFolder
from tests.support import (
    assert_same_table,
    index_by_key,
    get_data_file_mtimes,
    get_physical_plan,
    to_sorted_rows,
)


def test_read_shards_aligns_columns_by_name(spark, tmp_path):
    pq.write_table(
        pa.table({"plate": pa.array([1], pa.int32()), "lfc": [0.5], "name": ["a"]}),
        tmp_path / "1.parquet",
    )
    pq.write_table(
        pa.table({"LFC": [1.5], "plate": [2], "extra": [True], "n_cells_trt": [7]}),
        tmp_path / "2.parquet",
    )
    shards = read_shards(
        spark, f"{tmp_path}/*.parquet", schemas.WIDE_EXPRESSION, {"drug": "name"}
    )
    assert shards.schema == schemas.WIDE_EXPRESSION
    assert index_by_key(shards.select("plate", "drug", "lfc", "n_cells_trt")) == {
        1: ("a", 0.5, None),
        2: (None, 1.5, 7),
    }


def test_union_fills_missing_columns_with_null(table):
    union_df = union_by_name(
        table([(1, "x")] * 2, "a int, b string"), table([("y",)], "b string")
    )
    assert to_sorted_rows(union_df) == [(None, "y"), (1, "x"), (1, "x")]


@pytest.mark.parametrize("sep", [",", "\t"])
def test_report_round_trips_special_characters(spark, table, tmp_path, sep):
    # Synthetic fields that would break a naive writer or reader.
    texts = [
        "a\tb",
        'a "b", c',
        '"',
        "two\nlines",
        "cr\rlf\r\n",
        " padded ",
        "#no comment",
        "back\\slash\\",
        "β",
        None,
    ]
    df = table(
        [(text, i) for i, text in enumerate([*texts, "x" * 100_000])],
        "text string, id int",
    )
    write_report(df, f"{tmp_path}/report", sep=sep)
    assert_same_table(read_delimited(spark, f"{tmp_path}/report", df.schema, sep), df)


def test_empty_report_includes_header(spark, table, tmp_path):
    write_report(
        table([("a", 1)], "text string, id int").repartition(2).filter("id > 1"),
        f"{tmp_path}/report",
    )
    report = read_delimited(spark, f"{tmp_path}/report")
    assert (report.columns, report.count()) == (["text", "id"], 0)


def test_catalogue_columns_are_selected_by_name(spark, tmp_path):
    locus_group = "protein-coding gene"
    lines = [
        f'"a\n\tb"\t{locus_group}\tAb',
        f"\t{locus_group}\tAb",
        f"x\t{locus_group}\t",
        "y\tother\tC",
    ]
    (tmp_path / "genes.tsv").write_text(
        "\n".join(["title\tlocus_group\tsymbol", *lines])
    )
    assert to_sorted_rows(
        load_gene_catalogue(
            spark, Inputs("", {"gene_catalogue": f"{tmp_path}/genes.tsv"})
        )
    ) == [("Ab", 2)]
    with pytest.raises(InvalidInputError, match="mapped_symbol"):
        read_delimited(spark, f"{tmp_path}/genes.tsv", schemas.GENE_ID_MAP, "\t")
    with pytest.raises(MissingInputError):
        load_gene_catalogue(
            spark, Inputs("", {"gene_catalogue": f"{tmp_path}/absent.tsv"})
        )


def test_loads_wide_matrix_with_blank_first_header(spark, tmp_path):
    n_extra_cols = 1500
    header = ",a.b`c_1,d (e)_2," + ",".join(f"g_{i}" for i in range(n_extra_cols))
    (tmp_path / "wide.csv").write_text(
        f"{header}\nm1,0.25,1e-300{',0.5' * n_extra_cols}\nm2,,NaN{',' * n_extra_cols}\n"
    )
    rows = to_sorted_rows(
        load_dependency_matrix(
            spark, Inputs("", {"gene_dependency": f"{tmp_path}/wide.csv"})
        )
    )
    assert rows[:2] == [
        ("m1", "a.b`c_1", "A.B`C", 0.25),
        ("m1", "d (e)_2", "D (E)", 1e-300),
    ]
    assert len(rows) == 2 + n_extra_cols


def test_inputs_support_csv_with_column_mapping(spark, tmp_path):
    (tmp_path / "list.csv").write_text("IDs,Drug.Name\nc1,first\nc1,second\n")
    column_mapping = {"compound_id": "IDs", "drug_name": "Drug.Name"}
    inputs = Inputs(
        "", {"compounds": f"{tmp_path}/list.csv"}, {"compounds": column_mapping}
    )
    entries = inputs.read_list(spark, "compounds").orderBy("entry_no")
    assert [(row.compound_id, row.drug_name) for row in entries.collect()] == [
        ("c1", "first"),
        ("c1", "second"),
    ]


def test_shard_columns_are_renamed_and_cast_to_schema(spark, tmp_path):
    source_data = {
        "Fold": pa.array([0.5, 1], pa.float32()),
        "plate": ["7", "none"],
        "concentration": [5.0, 0.5],
    }
    pq.write_table(pa.table(source_data), tmp_path / "diff_expression.parquet")
    shards = Study(
        spark, Inputs(str(tmp_path), columns={"diff_expression": {"lfc": "fold"}})
    ).shards
    assert shards.schema == schemas.SHARD
    assert to_sorted_rows(shards.select("lfc", "plate", "concentration", "drug")) == [
        (0.5, 7, 5, None),
        (1, None, 0.5, None),
    ]


def test_na_tokens_parse_as_null_in_numeric_columns_only(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(",a_1,b_2,c_3\nNA,NA,0.5,#N/A\n")
    (tmp_path / "long.csv").write_text("compound_id,model_id,lfc\nNA,null,N/A\n")
    inputs = Inputs(
        "",
        {
            "gene_dependency": f"{tmp_path}/wide.csv",
            "viability_screen": f"{tmp_path}/long.csv",
        },
    )
    assert to_sorted_rows(load_dependency_matrix(spark, inputs)) == [
        ("NA", "b_2", "B", 0.5)
    ]
    assert to_sorted_rows(
        inputs.read(spark, "viability_screen", schemas.SCREEN_CELLS)
    ) == [("NA", "null", None)]


@pytest.mark.parametrize("plate", ["plate7", 2**40])
def test_failed_cast_reports_column_and_value(spark, tmp_path, plate):
    pq.write_table(pa.table({"plate": [plate]}), tmp_path / "shard.parquet")
    with pytest.raises(
        Exception, match=f"unconvertible value in the int column plate: {plate}"
    ):
        Study(spark, Inputs("", {"diff_expression": str(tmp_path)})).shards.collect()


def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, configure, tmp_path
):
    (tmp_path / "long.csv").write_text(
        "compound_id,model_id,lfc\n" + "c,m,0.5\n" * 5000
    )
    configure("spark.sql.files.maxPartitionBytes", "10k")
    for multiline, n_partitions in [((), 4), (("viability_screen",), 1)]:
        inputs = Inputs(
            "", {"viability_screen": f"{tmp_path}/long.csv"}, multiline=multiline
        )
        screen_df = inputs.read(spark, "viability_screen", schemas.SCREEN_CELLS)
        partition_sums = dict(
            screen_df.groupBy(F.spark_partition_id()).sum("lfc").collect()
        )
        assert (
            len(partition_sums) == n_partitions and sum(partition_sums.values()) == 2500
        )


def test_non_numeric_screen_values_are_quarantined(spark, tmp_path):
    fields = ["-1.5e2", "-Infinity", "", "NA", "NaN", "<=-8", "1d", "nan"]
    lines = [f"{field},extra, c ,{i}" for i, field in enumerate(fields)]
    (tmp_path / "screen.csv").write_text(
        "\n".join(["lfc,note,compound_id,model_id", *lines])
    )
    screen_df = ingest_screen_text(
        spark, Inputs("", {"viability_screen": f"{tmp_path}/screen.csv"}), tmp_path
    )
    expected = [
        (-150, "valid", None),
        (-inf, "valid", None),
        *[(None, "missing", None)] * 3,
    ]
    expected += [(None, "invalid", field) for field in fields[5:]]
    assert to_sorted_rows(screen_df) == [
        (" c ", str(i), *outcome) for i, outcome in enumerate(expected)
    ]
    assert spark.read.parquet(f"{tmp_path}/invalid_records").count() == 3
    assert json.loads((tmp_path / "reports/records.json").read_text()) == {
        "n_valid": 2,
        "n_missing": 3,
        "n_invalid": 3,
    }


def test_write_table_does_not_overwrite_existing_output(table, tmp_path):
    written_df = write_table(table([(1,)], "a int"), f"{tmp_path}/t")
    with pytest.raises(OutputExistsError):
        write_table(table([(2,)], "a int"), f"{tmp_path}/t")
    assert to_sorted_rows(written_df) == [(1,)]


def test_versioned_folder_ignores_uncommitted_and_removes_only_own_versions(
    spark, tmp_path
):
    previous_writer = VersionedFolder(spark, str(tmp_path))
    previous_writer.commit(previous_writer.draft(note="é"))
    (tmp_path / "v000002").mkdir()
    versions = VersionedFolder(spark, str(tmp_path))
    assert (versions.latest().number, versions.latest().notes) == (1, {"note": "é"})
    for _ in range(2):
        versions.commit(versions.draft())
    versions.remove_own_versions(keep=[4])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v000001",
        "v000002",
        "v000004",
    ]


def test_upsert_writes_deltas_without_rewriting_base_files(spark, table, tmp_path):
    initial_df = table(
        [(key, 0) for key in [None, *range(50_000)]], "key int, value int"
    )
    keyed_table = KeyedTable(
        spark, str(tmp_path), initial_df.schema, ["key"], max_segments=3
    )
    assert to_sorted_rows(keyed_table.read()) == []
    keyed_table.upsert(initial_df)
    base_mtimes = get_data_file_mtimes(tmp_path)
    for value in range(1, 8):
        before = get_data_file_mtimes(tmp_path)
        keyed_table.upsert(table([(None, value), (-value, value)], initial_df.schema))
        assert (
            sum(
                pq.read_metadata(path).num_rows
                for path in get_data_file_mtimes(tmp_path).keys() - before
            )
            <= 2 + 1 + value
        )
    expected = [(None, 7), *[(key, max(-key, 0)) for key in range(-7, 50_000)]]
    assert to_sorted_rows(keyed_table.read()) == expected
    assert base_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    assert len(list(tmp_path.iterdir())) <= 5 and not (tmp_path / "v000002").exists()
    keyed_table.compact()
    assert to_sorted_rows(
        keyed_table.read()
    ) == expected and "Exchange" not in get_physical_plan(keyed_table.read())
    with pytest.raises(SettingsError, match="keys"):
        KeyedTable(spark, str(tmp_path), initial_df.schema, ["value"])
