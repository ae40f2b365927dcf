"""Size-checked broadcast and salted joins give the rows of a plain join,
also when one key holds most of the facts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferry.operators.lookups import lookup_join, tables_at_most


@pytest.fixture(scope="module")
def facts(spark):
    hot = spark.range(3000).select(F.lit("HOT").alias("k"), F.col("id").alias("v"))
    cold = spark.range(300).select(F.concat(F.lit("K"), (F.col("id") % 30).cast("string")).alias("k"),
                                   F.col("id").alias("v"))
    nulls = spark.range(5).select(F.lit(None).cast("string").alias("k"), F.col("id").alias("v"))
    return hot.unionByName(cold).unionByName(nulls)


@pytest.fixture(scope="module")
def dim(spark):
    rows = [("HOT", "h")] + [(f"K{i}", f"d{i}") for i in range(0, 30, 2)]
    return spark.createDataFrame(rows, "k string, d string")


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(facts, dim, how):
    plain = facts.join(dim, ["k"], how)
    salted = lookup_join(facts, dim, ["k"], how, max_rows=0)
    broadcast = lookup_join(facts, dim, ["k"], how, max_rows=100)
    assert _rows(salted) == _rows(plain) == _rows(broadcast)


def test_bounds_checked_in_one_pass(spark, facts, dim):
    assert tables_at_most({"facts": facts, "dim": dim}, 100) == {"facts": False, "dim": True}
    assert tables_at_most({"empty": spark.range(0)}, 0) == {"empty": True}
