"""Code-list ("option set") lookups.

The code list maps (set name, label) to an id.  Encoding always filters on
the set name, because one label can belong to two sets ("Credit Card" is a
payment method and a product type).  Lookups are left joins against one row
per label, so they never add or drop rows.  The code list is an enumeration
of bounded size; no hint is given, so the optimizer broadcasts it after
checking its estimated size and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class AmbiguousCode(RuntimeError):
    """A label matched more than one code of its set."""


AMBIGUOUS_MARK = "ambiguous code"


def _lookup(codes: DataFrame, set_name: str, with_count: bool) -> DataFrame:
    aggs = [F.min("OptionSetID").alias("_code_id")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("_code_matches"))
    return (codes.filter(F.col("OptionSetName") == F.lit(set_name))
                 .groupBy(F.col("OptionSetValue").alias("_code_label"))
                 .agg(*aggs))


def encode_option(df: DataFrame, codes: DataFrame, set_name: str, label_col: str,
                  id_col: str) -> DataFrame:
    """Add ``id_col``: the smallest id of the ``set_name`` code whose value
    equals ``label_col`` exactly; NULL for NULL or unknown labels."""
    lookup = _lookup(codes, set_name, with_count=False)
    return (df.join(lookup, df[label_col] == lookup["_code_label"], "left")
              .withColumnRenamed("_code_id", id_col)
              .drop("_code_label"))


def encode_option_strict(df: DataFrame, codes: DataFrame, set_name: str, label_col: str,
                         id_col: str) -> DataFrame:
    """As ``encode_option`` but a label that matches two codes of the set fails
    the job when the row is evaluated, so a write of the result commits
    nothing."""
    lookup = _lookup(codes, set_name, with_count=True)
    joined = df.join(lookup, df[label_col] == lookup["_code_label"], "left")
    message = F.concat(F.lit(f"{AMBIGUOUS_MARK} in set {set_name} for label '"),
                       F.col("_code_label"), F.lit("'"))
    code = F.when(F.col("_code_matches") > 1, F.raise_error(message)).otherwise(F.col("_code_id"))
    return (joined.withColumn(id_col, code.cast("string"))
                  .drop("_code_id", "_code_label", "_code_matches"))


def decode_option(df: DataFrame, codes: DataFrame, id_col: str, label_col: str,
                  how: str = "inner") -> DataFrame:
    """Add ``label_col``, the value of the code whose id equals ``id_col``
    (any set).  ``how="inner"`` drops rows with a NULL or unknown id;
    ``how="left"`` keeps them with a NULL label."""
    lookup = codes.select(F.col("OptionSetID").alias("_code_id"),
                          F.col("OptionSetValue").alias(label_col))
    return (df.join(lookup, df[id_col] == lookup["_code_id"], how)
              .drop("_code_id"))


def option_set_members(codes: DataFrame) -> DataFrame:
    """The sorted distinct values of each set and its number of codes."""
    return codes.groupBy(F.col("OptionSetName").alias("option_set_name")).agg(
        F.array_sort(F.collect_set("OptionSetValue")).alias("option_values"),
        F.count(F.lit(1)).alias("code_count"))


def unknown_labels(df: DataFrame, codes: DataFrame, set_name: str, label_col: str,
                   source_column: str) -> DataFrame:
    """Labels of ``label_col`` that match no code of ``set_name`` exactly,
    with how many rows carry each; NULL labels are reported once."""
    known = (codes.filter(F.col("OptionSetName") == F.lit(set_name))
                  .select(F.col("OptionSetValue").alias("_known")).distinct())
    counted = df.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("row_count"))
    missing = counted.join(known, counted["label"] == known["_known"], "left_anti")
    return missing.select(F.lit(source_column).alias("source_column"), "label",
                          F.col("row_count").cast("long"))
