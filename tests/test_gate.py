"""The quality gate before the published star."""

from __future__ import annotations

import pytest

from strata.jobs import gate, loads
from strata.queries.warehouse import AS_OF, scratch_catalog
from strata.schemas import GOLD_OBJECTS
from strata.sources.tables import read_inputs

OVER_SILVER = ("dq_keys", "dq_whitespace", "dq_intervals", "dq_amounts", "dq_future_dates")
OTHERS = ("dq_sales_orphans", "dq_erp_orphans", "dq_fanout", "dq_orphan_facts")


def star(catalog):
    return {name: sorted(map(str, catalog.read("gold", name).collect())) if catalog.exists("gold", name) else None
            for name in GOLD_OBJECTS}


def test_limits_of_unknown_checks_are_an_error(spark, sf0001):
    catalog = scratch_catalog(spark, "limits")
    loads.load_bronze_frames(catalog, read_inputs(spark, sf0001))
    loads.load_silver(catalog, as_of=AS_OF)
    with pytest.raises(ValueError, match="dq_typo"):
        gate.publish_if_good(catalog, {"dq_typo": 1})
