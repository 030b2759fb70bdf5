"""Physical plans: native operators stay in the JVM, scans are pruned, and
no window runs unpartitioned over raw gift rows."""

from __future__ import annotations

from givelens.plans import drought, forecast, summary


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_jobs_have_no_python_evaluation(spark, sf0001):
    for job in (drought.drought_alerts_job, summary.summary_kpis_job, forecast.smoothing_forecast_job):
        p = plan_of(job(spark, sf0001))
        assert "Python" not in p and "ArrowEval" not in p, job.__name__


def test_gift_scan_reads_only_needed_columns(spark, sf0001):
    p = plan_of(drought.drought_alerts_job(spark, sf0001))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "campaign" not in scan and "category" not in scan and "region" not in scan


def test_windows_are_partitioned(spark, sf0001):
    for job in (drought.monthly_zscore_job, forecast.lag_features_job, forecast.exponential_smoothing_job):
        p = plan_of(job(spark, sf0001))
        for line in p.splitlines():
            if "Window [" in line:
                assert "org_id" in line.split("Window [", 1)[1], line


def test_broadcast_only_below_the_row_limit(spark):
    from givelens.operators.lookups import checked_broadcast

    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    facts = spark.range(5000).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan_of(facts.join(checked_broadcast(small, 100), "k"))
        assert "BroadcastHashJoin" not in plan_of(facts.join(checked_broadcast(big, 100), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_model_inputs_spread_over_all_cores(spark):
    from givelens.operators.forecasters import spread_by_key

    df = spark.range(100).selectExpr("id % 7 AS org_id", "id AS v")
    spread = spread_by_key(df, ["org_id"])
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism * 3
