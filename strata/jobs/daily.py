"""The daily update: customer files and order-line changes carried through silver into the published star.

Customers keep the surrogate keys that they have, and readers see the new dimensions and the new fact at the same
moment. Every step can be repeated: a delivery that comes again, or that stopped on its way, ends in the same star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.jobs.audit import Audit
from strata.jobs.changes import merge_sales_changes, read_order_lines
from strata.jobs.deliveries import keyed_customers, load_customer_files
from strata.jobs.loads import gold_object
from strata.jobs.star import new_state, publish_state, write_object
from strata.plans.gold import fact_sales
from strata.schemas import LOAD_STAMP
from strata.sources.catalog import Catalog, complete_rows

CHANGED_LINES = "changed_order_lines"


def all_order_lines(catalog: Catalog) -> DataFrame:
    """The silver order lines of the extract together with those that the change feed left."""
    extract = complete_rows(catalog.spark, catalog.table("silver", "crm_sales_details"))[0].drop(LOAD_STAMP)
    changed = read_order_lines(catalog.spark, catalog.location("silver", CHANGED_LINES))
    return extract.unionByName(changed.select(*extract.columns))


def publish_star(catalog: Catalog, audit: Audit | None = None) -> dict[str, DataFrame]:
    """Publish the star of the silver tables as one state, with lasting customer keys; returns its objects."""
    audit = audit or Audit(catalog)
    folder, star = new_state(catalog), {}
    for name, build in (("dim_customers", lambda: keyed_customers(catalog)),
                        ("dim_products", lambda: gold_object(catalog, "dim_products")),
                        ("fact_sales", lambda: fact_sales(all_order_lines(catalog), star["dim_products"],
                                                          star["dim_customers"]))):
        with audit.step("gold", name) as record:
            star[name] = write_object(build(), folder, name)
            record.rows_written = star[name].count()
    with audit.step("gold", "publication"):
        publish_state(catalog, folder, star)
    return {name: catalog.read("gold", name) for name in star}


def update_star(catalog: Catalog, lines: DataFrame, changes: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """Carry a day's customer files (``lines``) and order-line changes into the published star.

    The silver tables must be loaded. Rejected file lines go to ``bronze.quarantine``. The audit has a row for every
    step that the run reached, also for one that failed; a failed run leaves the published star as it was.
    """
    audit = Audit(catalog)
    load_customer_files(catalog, lines, audit, as_of)
    with audit.step("silver", CHANGED_LINES):
        merge_sales_changes(changes, catalog.location("silver", CHANGED_LINES))
    return publish_star(catalog, audit)
