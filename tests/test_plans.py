"""Tests for the physical plan properties that queries need to scale to large datasets."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfwise.operators.intervals import interval_join
from kerfwise.queries import archives, matrices, outcomes, process, requests, signals
from tests.support import settings


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


@pytest.mark.parametrize(
    "query",
    [
        signals.interval_join,
        signals.segment_stats,
        signals.segment_slope,
        archives.archive_signal_scan,
        outcomes.confusion_matrix,
        requests.history_summary,
    ],
)
def test_relational_queries_avoid_nested_loop_joins_and_python_udfs(
    spark, tables, query
):
    assert not re.search(
        "NestedLoop|Cartesian|Python|InArrow|InPandas",
        get_physical_plan(query(spark, tables)),
    )


def test_interval_join_partitions_by_run_and_cell_and_prunes_channel_columns(
    spark, tables
):
    plan = get_physical_plan(signals.interval_join(spark, tables))
    assert re.search(r"Exchange hashpartitioning\(machine\S+ dataset\S+ .*_cell", plan)
    assert (
        "ReadSchema: struct<sample_id:bigint,machine:string,dataset:string,time_s:double>"
        in plan
    )


def test_interval_join_splits_skewed_partitions(spark):
    points_df = spark.range(90_000, numPartitions=12).selectExpr(
        "id", "1 AS run", "if(id % 3 = 0, 5D, id) AS time_s"
    )
    intervals_df = spark.range(0, 90_000, 10).selectExpr(
        "int(id >= 0) AS run", "id * 1D AS start_s", "id + 9D AS end_s"
    )
    totals_df = (
        interval_join(points_df, intervals_df, ["run"])
        .groupBy("start_s")
        .agg(F.sum("id"))
    )
    # Scale the AQE thresholds down to match the small test dataset.
    aqe = {
        "skewJoin.skewedPartitionThresholdInBytes": "16k",
        "advisoryPartitionSizeInBytes": "16k",
    }
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "64"}
        | {f"spark.sql.adaptive.{k}": aqe[k] for k in aqe},
    ):
        assert len(totals_df.collect()) == 9000
        assert "skew=true" in get_physical_plan(totals_df)


def test_channel_statistics_use_one_shuffle_after_join(spark, tables):
    assert (
        get_physical_plan(
            signals.load_segmentation(spark, tables).channel_statistics()
        ).count("Exchange")
        == 3
    )


def test_feature_vectors_scan_and_repartition_channels_once(spark, tables):
    vectors_df = signals.load_segmentation(spark, tables).feature_vectors()
    vectors_df.collect()
    plan = get_physical_plan(vectors_df).partition("== Initial Plan ==")[0]
    assert plan.count(",smarms:string") == plan.count("ReusedExchange") == 1
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(segment_id[^)]*\), REPARTITION", plan
            )
        )
        == 1
    )
    assert (
        plan.count("- Exchange") == 4
    ), "both sides of the interval join, the gathering, and the segments' own rows"


def test_band_energy_reads_only_spectral_channels(spark, tables):
    assert (
        "time_s:double,smarms:string,xmarms:string,ymarms:string,zmarms:string>"
        in get_physical_plan(signals.segment_band_energy(spark, tables))
    )


@pytest.mark.parametrize(
    "query", [process.stratified_split, process.impute_missing, matrices.kfold_assign]
)
def test_splitting_and_imputation_avoid_shuffles_and_windows(spark, tables, query):
    assert not re.search(r"\bExchange|Window", get_physical_plan(query(spark, tables)))


def test_history_latest_avoids_global_sort(spark, tables):
    assert "TakeOrderedAndProject(limit=50" in get_physical_plan(
        requests.history_latest(spark, tables)
    )
