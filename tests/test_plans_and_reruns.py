"""Plan shapes that matter at scale, and reruns that must change nothing."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from lendlake.jobs import analytics, lake_jobs, relational_jobs
from lendlake.jobs.relational_jobs import INCREMENTAL_ORDER, RelationalSilver, Warehouse
from lendlake.operators.codes import AmbiguousCode
from lendlake.plans import silver
from lendlake.plans.lake import LakeRun
from lendlake.sources.landing import Landing


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_code_lookup_is_broadcast_and_latest_row_limited_before_shuffle(spark, small_dir):
    land = Landing(spark, small_dir)
    df = silver.credit_accounts(land.staged_accounts(), land.option_codes())
    df.collect()
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "BroadcastHashJoin" in plan
    assert plan.count("WindowGroupLimit") >= 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    df = analytics.latest_credit_score(spark, small_dir)
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "amount" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    land = Landing(spark, small_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(silver.transaction_payments(land.staged_payments(), land.option_codes()).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(silver.transaction_payments(land.staged_payments(), land.option_codes()).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_reloading_the_same_snapshot_adds_no_versions(spark, small_dir):
    run = LakeRun(spark, small_dir)
    first = run.gold_dim_account()
    again = LakeRun(spark, small_dir, root=run.root)
    second = again.gold_dim_account()
    assert second.changed_rows == 0
    assert second.row_count == first.row_count
    assert sorted(second.state.collect()) == sorted(first.state.collect())


def test_incremental_rerun_inserts_nothing_and_product_fails(spark, small_dir):
    rs = RelationalSilver(LakeRun(spark, small_dir))
    rs.build_targets()
    first = {n: rs.load(n, attempt=1) for n in INCREMENTAL_ORDER}
    assert first["Product"].failed and first["Product"].inserted_rows == 0
    assert "Loan" in first["Product"].error
    assert not any(first[n].failed for n in INCREMENTAL_ORDER if n != "Product")
    second = {n: rs.load(n, attempt=2) for n in INCREMENTAL_ORDER}
    assert all(r.inserted_rows == 0 for r in second.values())


def test_warehouse_rerun_adds_nothing(spark, small_dir):
    run = LakeRun(spark, small_dir)
    wh = Warehouse(run)
    wh.dim_customer(), wh.dim_product(), wh.dim_account(), wh.fact_incremental()
    again = Warehouse(LakeRun(spark, small_dir, root=run.root))
    again.dim_customer(), again.dim_product(), again.dim_account(), again.fact_incremental()
    assert all(added == 0 for _, added in again.counts.values())

    def rows(counts):
        return {k: n() if callable(n) else n for k, (n, _) in counts.items()}

    assert rows(again.counts) == rows(wh.counts)


def test_ambiguous_status_fails_the_account_load(spark, small_dir, monkeypatch):
    codes = Landing.option_codes

    def with_second_active(self):
        found = codes(self)
        twin = found.filter("OptionSetName = 'Status' AND OptionSetValue = 'Active'")
        return found.unionByName(twin.withColumn("OptionSetID", F.lit("second")))

    monkeypatch.setattr(Landing, "option_codes", with_second_active)
    with pytest.raises(AmbiguousCode, match="Active"):
        relational_jobs.incremental_credit_account(spark, small_dir)


def test_tables_read_back_when_only_the_context_names_the_folder(small_dir):
    """A session without the setting, whose context has a checkpoint folder."""
    code = f"""
import tempfile
from pyspark.sql import SparkSession
from lendlake.jobs import lake_jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lendlake-tests-"))
customers = lake_jobs.gold_dim_customer(spark, {small_dir!r}).count()
print("customers", customers, lake_jobs.silver_customer(spark, {small_dir!r}).count())
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300,
                          cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    gold, silver_rows = map(int, done.stdout.split("customers ")[1].split())
    assert gold == silver_rows > 0


def test_calendar_tables(spark, small_dir):
    day = lake_jobs.silver_date(spark, small_dir).filter("DateKey = 20000101").first()
    assert (day["WeekOfYear"], day["Quarter"], day["Year"]) == (52, 1, 2000)
    assert lake_jobs.gold_dim_date(spark, small_dir).count() == 18628


def test_calendar_reaches_every_date(spark):
    accounts = spark.createDataFrame([(dt.date(1999, 12, 30), None)], "OpenDate date, CloseDate date")
    payments = spark.createDataFrame([(dt.datetime(2051, 1, 2, 23, 0),)], "PaymentDate timestamp_ntz")
    days = silver.calendar_of(accounts, payments).agg(F.min("FullDate"), F.max("FullDate"), F.count("*")).first()
    assert tuple(days) == (dt.date(1999, 12, 30), dt.date(2051, 1, 2), 18628 + 4)
