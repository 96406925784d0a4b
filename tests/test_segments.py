"""Customer segments."""

from pyspark.sql import functions as F

from strata.plans.customers import standardize
from tests.plans import plan


def test_values_are_computed_once(spark):
    values = spark.range(6).groupBy((F.col("id") % 3).alias("customer_id")).agg(F.sum("id").alias("spent"))
    found = standardize(values, ["spent"])
    assert "HashAggregate" not in plan(found)
    assert sorted(round(r.z_spent, 3) for r in found.collect()) == [-1.225, 0.0, 1.225]
