"""Joins against lookup tables.  Spark broadcasts a table that is small enough in bytes and shuffles others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup(df: DataFrame, dictionary: DataFrame, code: str | Column, name: str,
           code_name: str | None = None) -> DataFrame:
    """Inner join to the code dictionary: adds ``name`` (the ``dic_name``).

    Unknown and null codes drop the row, as the facts require.  With
    ``code_name`` the matched ``dic_code`` is kept under that name.
    """
    codes = dictionary.select(F.col("dic_code").alias("_dic_code"), F.col("dic_name").alias(name))
    key = F.col(code) if isinstance(code, str) else code
    out = df.join(codes, key == F.col("_dic_code"), "inner")
    if code_name:
        return out.withColumnRenamed("_dic_code", code_name)
    return out.drop("_dic_code")


def dictionary_versions(entries: DataFrame) -> DataFrame:
    """How long every name of a code held: ``code, dic_name, after_seq, until_seq`` (null: to this day).

    ``entries`` are the dictionary's changes (``seq, xid, type, data``).  After each of them the
    one with the largest ``xid``, then ``seq``, decides; a delete leaves the code without a name.
    """
    code = Window.partitionBy("code").orderBy("seq")
    known = entries.where(F.col("type").isin("insert", "update", "bootstrap-insert", "delete") & F.col("data")["dic_code"].isNotNull())
    name = F.when(F.col("type") != "delete", F.struct(F.col("data")["dic_name"].alias("dic_name")))
    # A missing transaction number is the lowest: null sorts first in a struct.
    decided = known.select(F.col("data")["dic_code"].alias("code"), "seq", F.struct("xid", "seq", name.alias("name")).alias("entry"))
    held = decided.select("code", F.max("entry").over(code.rowsBetween(Window.unboundedPreceding, 0)).alias("last"),
                          F.col("seq").alias("after_seq"), F.lead("seq").over(code).alias("until_seq"))
    return held.where("last.name is not null").select("code", "last.name.dic_name", "after_seq", "until_seq")


def lookup_on_arrival(facts: DataFrame, versions: DataFrame, code: str = "code") -> DataFrame:
    """``facts`` (with ``seq``) with the ``dic_name`` that their code had when they arrived; others are dropped."""
    held = versions.withColumnRenamed("code", "_code")
    then = (F.col("seq") > F.col("after_seq")) & (F.col("until_seq").isNull() | (F.col("seq") <= F.col("until_seq")))
    return facts.join(held, (F.col(code) == F.col("_code")) & then).drop("_code", "after_seq", "until_seq")


def unknown_codes(df: DataFrame, dictionary: DataFrame, code: str | Column) -> DataFrame:
    """Rows whose code is null or not in the dictionary (an anti join)."""
    codes = dictionary.select(F.col("dic_code").alias("_dic_code"))
    key = F.col(code) if isinstance(code, str) else code
    return df.join(codes, key == F.col("_dic_code"), "left_anti")
