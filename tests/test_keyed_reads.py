"""Reading a keyed table shuffles only the rows that a later upsert may have replaced."""

from pyspark.sql.types import StructType

from perturbspark.sources.keyed import KeyedTable
from tests.support import to_sorted_rows

KEYED_TABLE_SCHEMA = "drug string, gene string, value int"


def test_rows_unaffected_by_later_upserts_skip_deduplication(
    spark, table, tmp_path, monkeypatch
):
    unaffected_rows = [(f"drug{i}", "g", i) for i in range(100)]
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(KEYED_TABLE_SCHEMA),
        ["drug", "gene"],
        newest_by=["value"],
    )
    keyed_table.merge(
        table(
            [*unaffected_rows, (None, "g", 1), (None, "h", 5), (None, "h", 4)],
            KEYED_TABLE_SCHEMA,
        )
    )
    keyed_table.merge(
        table([(None, "g", 2), (None, "h", 3), ("", "g", 0)], KEYED_TABLE_SCHEMA)
    )
    deduplicate = keyed_table._newest
    dedup_input_counts = []
    monkeypatch.setattr(
        keyed_table,
        "_newest",
        lambda df: dedup_input_counts.append(df.count()) or deduplicate(df),
    )
    assert to_sorted_rows(keyed_table.read()) == [
        (None, "g", 2),
        (None, "h", 5),
        ("", "g", 0),
        *sorted(unaffected_rows),
    ]
    assert dedup_input_counts == [5]
