"""Tests for query plan properties that only matter on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from perturbspark import Study
from perturbspark.errors import SettingsError
from perturbspark.operators.joins import broadcast_if_small
from perturbspark.plans import audits, expression
from perturbspark.runtime import (
    CHECKPOINT_DIR_KEY,
    MAX_GROUP_ROWS_KEY,
    Workspace,
    materialize,
    run_concurrently,
    get_shared_dir,
)
from tests.support import get_physical_plan, to_sorted_rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_cleaning_prunes_columns_and_pushes_filters_without_shuffle(spark, sample_data):
    above_scan, scan = get_physical_plan(Study(spark, sample_data).tidy).split(
        "FileScan parquet", 2
    )[:2]
    assert "Exchange" not in above_scan and "Python" not in above_scan
    columns_read = re.findall(r"(\w+)#", scan.split("]")[0])
    assert columns_read == [
        "drug",
        "gene_name",
        "lfc",
        "cell_line",
        "concentration",
        "plate",
    ]
    assert "In(plate" in scan.split("PushedFilters")[1]


def test_aggregates_regulator_edges_without_shuffle(spark, sample_data):
    plan = get_physical_plan(expression.profile_regulator_activity(spark, sample_data))
    assert "Exchange" not in plan.split("BroadcastHashJoin")[0] and "Python" not in plan


def test_profiles_are_shuffled_once(spark, sample_data):
    assert (
        get_physical_plan(
            expression.profile_regulator_activity(spark, sample_data)
        ).count("Exchange hash")
        == 1
    )


def test_program_scan_pushes_down_gene_filter(spark, sample_data, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(Study(spark, sample_data).program_measurements)
    assert re.search(r"PushedFilters: [^\n]*In\(gene_name", plan)


@pytest.mark.parametrize("job", [audits.gene_name_fates])
def test_plan_has_no_cartesian_or_nested_loop_join(spark, sample_data, job):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(job(spark, sample_data))
    )


def test_broadcasts_lookup_only_within_threshold(spark, configure):
    large_df = spark.range(10**9)
    lookup_df = materialize(spark.range(100))
    assert "BroadcastHashJoin" in get_physical_plan(
        large_df.join(broadcast_if_small(lookup_df), "id")
    )
    configure(BROADCAST_THRESHOLD_KEY, 100)
    assert "Broadcast" not in get_physical_plan(
        large_df.join(broadcast_if_small(lookup_df), "id")
    )


def test_splits_skewed_partition_when_lookup_is_too_large_to_broadcast(
    spark, configure
):
    configure(BROADCAST_THRESHOLD_KEY, 100)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id", "if(id % 10 = 0, id, 1) AS key"
    )
    joined = skewed_df.join(broadcast_if_small(skewed_df.groupBy("key").count()), "key")
    assert len(joined.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined)


def test_materializes_intermediate_tables_in_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def list_scratch_tables(spark):
    return set(Path(get_shared_dir(spark)).glob("scratch-*"))


def test_workspace_deletes_scratch_tables_unless_exported(spark):
    tables_before = list_scratch_tables(spark)
    with Workspace():
        with Workspace() as inner:
            (numbers,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
            doubled = inner.export(numbers.selectExpr("2 * id AS id"))
        assert len(list_scratch_tables(spark) - tables_before) == 1 and to_sorted_rows(
            doubled
        ) == [(0,), (2,), (4,)]
    assert list_scratch_tables(spark) == tables_before


def test_deletes_scratch_copy_of_oversized_group(spark, sample_data, configure):
    configure(MAX_GROUP_ROWS_KEY, 100)
    tables_before = list_scratch_tables(spark)
    n_drugs = expression.drug_lfc_box_stats(spark, sample_data).count()
    assert all(
        spark.read.parquet(str(path)).count() <= n_drugs
        for path in list_scratch_tables(spark) - tables_before
    )


@pytest.mark.parametrize("job", [expression.drug_gene_signatures])
def test_job_retains_only_result_table(spark, sample_data, job):
    tables_before = list_scratch_tables(spark)
    result = job(spark, sample_data)
    (retained_path,) = list_scratch_tables(spark) - tables_before
    assert result.count() == spark.read.parquet(str(retained_path)).count() > 0


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingsError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)
    cluster_session.conf[CHECKPOINT_DIR_KEY] = "hdfs:///shared/"
    assert get_shared_dir(cluster_session) == "hdfs:///shared"
