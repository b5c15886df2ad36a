"""Tests for the DataFrame helpers shared by corpus operators."""

from grantbook.functions.joins import lookup_join
from grantbook.llm.frames import materialize_narrow
from tests.checks import rows


def test_materialize_narrow_limits_file_count_without_coalescing_join_partitions(spark):
    session = spark.newSession()
    n_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 4 * n_cores)
    terms_df = session.range(400 * n_cores).toDF("term")
    joined_df = lookup_join(
        terms_df, terms_df.selectExpr("term", "-term AS weight"), ["term"]
    )
    materialized_df = materialize_narrow(
        joined_df.selectExpr(
            "*", "reflect('org.apache.spark.TaskContext', 'getPartitionId') AS task"
        )
    )
    assert rows(materialized_df, "term", "weight") == [
        (n, -n) for n in range(400 * n_cores)
    ]
    assert rows(materialized_df, "count(DISTINCT task)") == [(4 * n_cores,)]
    assert len(materialized_df.inputFiles()) <= n_cores
