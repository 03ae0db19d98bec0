"""Seeded generation jobs and the delinquency classifier over a landing folder.

Generated sizes follow the landing tables (one generated product, pool triple
or batch pair per staged account row), so the work grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.config import LoadClock, new_run_folder
from lendlake.operators.codes import decode_option, option_set_members
from lendlake.operators.dedup import latest_per_key
from lendlake.operators.incremental import insert_if_absent
from lendlake.plans import classifier, generate, silver
from lendlake.schemas import STAGED_ACCOUNT, STAGED_PAYMENT
from lendlake.sources.landing import Landing

SEED = 7


def _staged_rows(land: Landing) -> int:
    return land.raw("account_rows").count()


def generate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """A seeded catalogue with one product per staged account row."""
    land = Landing(spark, source_dir)
    return generate.generate_products(spark, _staged_rows(land), SEED)


def generate_id_pool(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded id triples over the product file's catalogue."""
    land = Landing(spark, source_dir)
    work = new_run_folder(spark, "id-pool")
    return generate.generate_id_pool(spark, land.product_file(), _staged_rows(land),
                                     f"{work}/catalogue", SEED).drop("pool_index")


def derive_option_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code list derived from the product file."""
    return generate.derive_option_set(spark, Landing(spark, source_dir).product_file(), SEED)


def stage_generated_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a seeded batch of account and payment pairs and append the pairs
    whose staging keys are new to copies of the staging tables.  Labels are
    drawn from the code list.  Returns the appended payment rows."""
    land = Landing(spark, source_dir)
    clock = LoadClock()
    work = new_run_folder(spark, "generated-batch")
    n = _staged_rows(land)
    pool = generate.generate_id_pool(spark, land.product_file(), n, f"{work}/catalogue", SEED)
    pool.write.mode("overwrite").parquet(f"{work}/pool")
    pool = spark.read.parquet(f"{work}/pool")
    members = {r["option_set_name"]: tuple(r["option_values"])
               for r in option_set_members(land.option_codes()).collect()}
    accounts, payments = generate.generate_batch(spark, pool, n, SEED, clock.business_date,
                                                 labels=members)
    staged = {"accounts": (land.staged_accounts(), accounts, STAGED_ACCOUNT),
              "payments": (land.staged_payments(), payments, STAGED_PAYMENT)}
    appended = {}
    for name, (current, new, table) in staged.items():
        target = f"{work}/staging/{name}"
        current.write.mode("overwrite").parquet(target)
        batch = latest_per_key(new, list(table.key), tie_break=table.names)
        appended[name], _ = insert_if_absent(spark, batch, target, list(table.key),
                                             f"{work}/pending/{name}")
    return appended["payments"]


def delinquency_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delinquency probability per account from payment and score history,
    trained on a hash split of the accounts; ``split`` marks held-out rows."""
    land = Landing(spark, source_dir)
    codes = land.option_codes()
    accounts = decode_option(silver.credit_accounts(land.staged_accounts(), codes), codes,
                             "StatusID", "Status", how="left")
    payments = silver.transaction_payments(land.staged_payments(), codes)
    history = silver.credit_history(land.staged_payments())
    features = classifier.account_features(accounts, payments, history, LoadClock().business_date)
    work = new_run_folder(spark, "classifier")
    features.write.mode("overwrite").parquet(f"{work}/features")
    return classifier.train_and_score(spark.read.parquet(f"{work}/features"), f"{work}/model")

