"""strata: a layered sales data warehouse built on Spark DataFrames.

CRM and ERP extracts land in typed *bronze* tables, are cleaned and conformed
into *silver* tables, and are published as a *gold* star schema (customer and
product dimensions, a sales fact) with data-quality checks and a load audit.

Subpackages:

- ``functions``: column expressions (code mappings, date and amount repair, key folding)
- ``operators``: reusable DataFrame operators (latest row per key, version history,
  gap-free surrogate keys, skew-aware lookups, quality checks, sketches)
- ``sources``: readers and writers (input tables, delimited extracts, layered catalog)
- ``plans``: table builders and reports (silver, gold, analytics)
- ``jobs``: load jobs (bronze, silver, gold, audit, refresh, delivery ingest)
- ``streaming``: Structured Streaming versions of the sales and customer loads
"""

__version__ = "0.1.0"
