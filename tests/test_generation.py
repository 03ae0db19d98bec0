"""Seeded generators and the keyed JSON messages."""

from pyspark.sql import functions as F

from lendlake.functions.columns import seeded_int
from lendlake.jobs import change_jobs, generation_jobs
from lendlake.plans import generate, silver
from lendlake.schemas import SILVER_CUSTOMER
from lendlake.sources.landing import Landing


def test_products_are_seeded_and_within_ranges(spark):
    a = generate.generate_products(spark, 500, seed=3)
    b = generate.generate_products(spark, 500, seed=3).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.countDistinct("ProductID").alias("ids"), F.min("InterestRate").alias("lo"),
                  F.max("InterestRate").alias("hi"),
                  F.collect_set("ProductType").alias("types")).first()
    assert stats["ids"] == 500
    assert float(stats["lo"]) >= 0.10 and float(stats["hi"]) <= 0.99
    assert set(stats["types"]) == set(generate.PRODUCT_TYPES)
    assert generate.generate_products(spark, 500, seed=4).join(a, "ProductID").count() == 0


def test_id_pool_products_exist_in_catalogue(spark, small_dir):
    pool = generation_jobs.generate_id_pool(spark, small_dir)
    catalogue = Landing(spark, small_dir).product_file().select(F.upper("ProductID").alias("ProductID"))
    assert pool.join(catalogue, "ProductID", "left_anti").count() == 0
    assert pool.select("AccountID").distinct().count() == pool.count()


def test_derived_code_list(spark, small_dir):
    codes = generation_jobs.derive_option_set(spark, small_dir)
    types = {r[0] for r in Landing(spark, small_dir).product_file().select("ProductType")
             .filter("ProductType IS NOT NULL").distinct().collect()}
    rows = codes.collect()
    assert len(rows) == 7 + len(types)
    assert len({r["OptionSetID"] for r in rows}) == len(rows)
    product_rows = [r for r in rows if r["OptionSetName"] == "ProductType"]
    assert {r["OptionSetValue"] for r in product_rows} == types
    assert all(r["Description"] == f"{r['OptionSetValue']} Product Type" for r in product_rows)


def test_generated_batch_appends_only_new_staging_keys(spark, small_dir):
    appended = generation_jobs.stage_generated_batch(spark, small_dir)
    staged = Landing(spark, small_dir).staged_payments()
    keys = ["AccountID", "TransactionID", "HistoryID"]
    assert appended.count() > 0
    assert appended.join(staged, keys, "left_semi").count() == 0
    assert appended.select(*keys).distinct().count() == appended.count()
    assert appended.filter(F.col("Amount").isNull() | (F.col("Amount") < 10)).count() == 0


def test_keyed_json_round_trips_to_silver_rows(spark, small_dir):
    messages = change_jobs.publish_keyed_json(spark, small_dir)
    fields = [c for c in SILVER_CUSTOMER.names if c != "CustomerID"]
    schema = ", ".join(f"{c} {SILVER_CUSTOMER.type_of(c).simpleString()}" for c in fields)
    parsed = messages.select(F.col("key").alias("CustomerID"),
                             F.from_json("value", schema).alias("v")).select("CustomerID", "v.*")
    expected = silver.customers(Landing(spark, small_dir).staged_accounts())
    assert sorted(parsed.collect()) == sorted(expected.select(*SILVER_CUSTOMER.names).collect())
    assert messages.filter(F.col("value").contains('":null')).count() > 0


def test_draws_reach_beyond_32_bits(spark):
    top = 10 ** 12
    draws = [r[0] for r in spark.range(200).select(seeded_int(1, "wide", 0, top, "id")).collect()]
    assert 0 <= min(draws) and 2 ** 32 < max(draws) <= top and len(set(draws)) == 200
