"""A gate before the published star: a new one takes the old one's place only if its data is good enough.

The new star is written next to the published one, where no reader sees it, and checked together with the silver tables
it was made of. All results go to ``ops.quality_checks``, whether or not the star is published.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.functions.dates import DEFAULT_AS_OF, as_of_literal
from strata.jobs.loads import ensure_table
from strata.jobs.star import new_state, publish_state, write_object
from strata.operators import quality
from strata.plans import findings, gold
from strata.schemas import INPUT_TABLES
from strata.sources.catalog import OPS, Catalog, append

CHECKS_TABLE = "quality_checks"
RESULT = T.StructType([T.StructField("check_name", T.StringType()), T.StructField("violations", T.LongType()),
                       T.StructField("allowed", T.LongType()), T.StructField("passed", T.BooleanType())])
HISTORY = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("checked_at", T.TimestampNTZType()),
                        *RESULT.fields])


def _findings(silver: dict[str, DataFrame], star: dict[str, DataFrame], as_of: dt.datetime) -> dict[str, DataFrame]:
    customers, demographics = silver["crm_cust_info"], silver["erp_cust_az12"]
    return {
        "dq_keys": findings.repeated_keys(silver),
        "dq_whitespace": findings.unwanted_spaces(silver),
        "dq_intervals": findings.inverted_versions(silver),
        "dq_amounts": findings.wrong_amounts(silver),
        "dq_future_dates": quality.future_dates(demographics, "bdate", as_of_literal(as_of)),
        "dq_sales_orphans": findings.orphan_sales(silver["crm_sales_details"], customers, silver["crm_prd_info"]),
        "dq_erp_orphans": findings.orphan_ids(customers, demographics, silver["erp_loc_a101"]),
        "dq_fanout": findings.fanout(star),
        "dq_orphan_facts": findings.orphan_facts(star),
    }


def publish_if_good(catalog: Catalog, limits: Mapping[str, int] | None = None, as_of: dt.datetime | None = None,
                    mode: str = "as_written") -> DataFrame:
    """Build the star from the silver tables and publish it if no check has more findings than its limit.

    ``limits`` maps names of checks to the findings they may have; none are allowed otherwise. Returns one row per check:
    check_name, violations, allowed, passed. If one didn't pass, readers keep the star they have, or
    none. Silver tables may be refreshed meanwhile: all steps use the versions that were current at the start.
    """
    spark, limits = catalog.spark, dict(limits or {})
    silver = {name: catalog.read("silver", name) for name in INPUT_TABLES}
    folder = new_state(catalog)
    star: dict[str, DataFrame] = {}

    def build(name: str, rows: DataFrame) -> None:
        star[name] = write_object(rows, folder, name)

    build("dim_customers", gold.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"],
                                              silver["erp_loc_a101"], mode=mode))
    build("dim_products", gold.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]))
    build("fact_sales", gold.fact_sales(silver["crm_sales_details"], star["dim_products"], star["dim_customers"],
                                        mode=mode))

    found = _findings(silver, star, as_of or DEFAULT_AS_OF)
    if unknown := limits.keys() - found.keys():
        raise ValueError(f"no such checks: {', '.join(sorted(unknown))}")
    results = []
    for name, rows in found.items():
        violations, allowed = rows.count(), limits.get(name, 0)
        results.append((name, violations, allowed, violations <= allowed))
    run = (uuid.uuid4().hex, dt.datetime.now())
    append(spark.createDataFrame([(*run, *r) for r in results], HISTORY),
           ensure_table(catalog, OPS, CHECKS_TABLE, HISTORY))
    if all(passed for *_, passed in results):
        publish_state(catalog, folder, star)
    return spark.createDataFrame(results, RESULT)
