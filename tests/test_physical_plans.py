"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.catalog import JOBS
from crashsift.operators.duplicates import find_duplicate_rows


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def get_executed_plan(job_name: str) -> str:
        result_df = JOBS[job_name](spark, awkward)
        result_df.toArrow()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return get_executed_plan


@pytest.fixture
def as_if_large(spark) -> SparkSession:
    """Return a session without AQE or auto-broadcast, so small tables shuffle like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def compute_max_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_scan_prunes_columns_and_pushes_down_cleaning_filters(plan_of):
    plan = plan_of("collision_frequency")
    schema = re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    assert (
        schema
        == "datetime_pst:string,severity:string,x:double,y:double,collision_type:string"
    )
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    for predicate in ("In(collision_type", "In(severity", "LessThanOrEqual(y,14.68)"):
        assert predicate in pushed_filters


@pytest.mark.parametrize(
    "name",
    [
        "split_accidents",
        "scale_by_fold",
        "one_hot_categories",
        "score_network_models",
        "assign_saved_clusters",
    ],
)
def test_row_wise_results_need_no_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["average_precision_by_class", "association_tests", "cluster_residuals"]
)
def test_totals_reuse_shuffle_exchange(plan_of, name):
    plan = plan_of(name)
    assert "ReusedExchange" in plan
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)


def test_large_duplicate_group_does_not_skew_partitions(as_if_large):
    skewed_df = (
        as_if_large.range(20_000)
        .toDF("row_id")
        .withColumn("place", F.col("row_id") < 0)
    )
    assert compute_max_partition_share(find_duplicate_rows(skewed_df, ["place"])) < 0.2
