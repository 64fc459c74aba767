"""A listing-sized side is broadcast only when a count bounds it."""

from feedyard.operators.joins import broadcast_if_small


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_under_the_bound(spark):
    prev = [spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")]
    # Switch off the planner's own size-based broadcast, so only the explicit choice shows.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = spark.range(1000).selectExpr("cast(id % 7 as string) as k", "id")
        files = spark.range(7).selectExpr("cast(id as string) as k", "id * 10 as t")
        small = lines.join(broadcast_if_small(files, max_rows=7), "k", "left")
        large = lines.join(broadcast_if_small(files, max_rows=6), "k", "left")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large) and "SortMergeJoin" in _plan(large)
        assert small.count() == large.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prev[0])
        spark.conf.set("spark.sql.adaptive.enabled", prev[1])
