"""Files, SQL over paths and frames, JDBC, conforming and joins."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from lendlake.config import new_run_folder
from lendlake.operators.joins import anti_join_keys, semi_join_residual
from lendlake.schemas import STAGED_PRODUCT
from lendlake.sources.files import sql_over_frames, sql_over_path
from lendlake.sources.landing import Landing
from lendlake.sources.lake import SchemaMismatch, conform_with_defaults, table_overwrite


def test_sql_over_path_and_frames(spark, small_dir):
    path = f"{small_dir}/option_codes.parquet"
    n = sql_over_path(spark, "SELECT count(*) AS n FROM {codes}", codes=path).first()["n"]
    codes = Landing(spark, small_dir).option_codes()
    m = sql_over_frames(spark, "SELECT count(*) AS n FROM {codes} WHERE OptionSetName = 'Status'",
                        codes=codes).first()["n"]
    assert n == 11 and m == 3


def test_conform_with_defaults_fills_only_omitted_columns(spark):
    df = spark.createDataFrame([("p1", "Name", None)], "productid string, ProductName string, Description string")
    out = conform_with_defaults(df, STAGED_PRODUCT, {"CreatedDate": dt.date(2024, 2, 1),
                                                     "UpdateDate": F.lit("2024-02-01")}).first()
    assert out["ProductID"] == "p1" and out["Description"] is None and out["ProductType"] is None
    assert out["CreatedDate"] == out["UpdateDate"] == dt.date(2024, 2, 1)


def test_overwrite_checks_stored_schema(spark):
    import pytest
    path = new_run_folder(spark, "schema") + "/t"
    spark.createDataFrame([(1,)], "ProductID int").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        table_overwrite(spark, spark.createDataFrame([], STAGED_PRODUCT.schema), path, STAGED_PRODUCT)


def test_anti_and_residual_semi_joins(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    right = spark.createDataFrame([(1, "a"), (2, "x")], "k int, v string")
    assert sorted(r["v"] for r in anti_join_keys(left, right, ["k"]).collect()) == ["c"]
    changed = semi_join_residual(left, right, ["k"], lambda col, l, r: col(f"{l}.v") != col(f"{r}.v"))
    assert [r["v"] for r in changed.collect()] == ["b"]
