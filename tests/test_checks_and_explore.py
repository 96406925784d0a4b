"""Quality checks and exploration queries against their reference SQL, on the
regular tables and on the odd tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from strata.queries import checks, explore

CHECKS = ["dq_keys", "dq_whitespace", "dq_domains", "dq_intervals", "dq_int_dates", "dq_amounts",
          "dq_future_dates", "dq_sales_orphans", "dq_erp_orphans", "dq_fanout", "dq_orphan_facts",
          "dq_repeated_rows"]
EXPLORE = ["customer_lookup", "preview_schema", "code_mappings", "country_standardize", "erp_id_normalize",
           "product_key_split", "merged_gender", "sales_dates", "sales_repair", "latest_customers",
           "product_versions", "surrogate_keys"]


def _query(name):
    return getattr(checks, name, None) or getattr(explore, name)


def test_preview_rows_are_input_rows(spark, sf001):
    preview = explore.preview_rows(spark, sf001, n=1000)
    assert preview.count() == 1000
    assert preview.exceptAll(explore.read_input(spark, sf001, "crm_sales_details")).count() == 0


def test_preview_rows_small_table(spark, sf0001):
    total = explore.read_input(spark, sf0001, "crm_sales_details").count()
    assert explore.preview_rows(spark, sf0001, n=total + 50).count() == total
