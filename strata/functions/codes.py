"""Code standardisation: short codes to descriptive values, country spellings, gender merge."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_, fold, trim_fold, trim_spaces
from strata.schemas import COUNTRY_ALIASES, NOT_AVAILABLE


def map_codes(c: Column | str, mapping: Mapping[str, str], trim: bool = False,
              default: str = NOT_AVAILABLE) -> Column:
    """Map a code to its word; anything else, and NULL, gives ``default``.

    Without ``trim`` only trailing spaces and case are ignored (a leading space
    makes the code unknown); with ``trim`` spaces at both ends are removed first.
    """
    key = trim_fold(c) if trim else fold(c)
    out = None
    for code, word in mapping.items():
        out = (F.when(key == F.lit(code), F.lit(word)) if out is None
               else out.when(key == F.lit(code), F.lit(word)))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def standardize_country(c: Column | str, aliases: Mapping[str, str] = COUNTRY_ALIASES,
                        blank: str = NOT_AVAILABLE) -> Column:
    """Standard country name: known codes mapped, NULL or blank to ``blank``,
    anything else passed through with spaces trimmed (case and accents kept)."""
    c = col_(c)
    key = trim_fold(c)
    out = F.when(c.isNull() | (key == F.lit("")), F.lit(blank))
    for code, name in aliases.items():
        out = out.when(key == F.lit(code), F.lit(name))
    return out.otherwise(trim_spaces(c))


def merge_gender_as_written(crm: Column | str, erp: Column | str) -> Column:
    """Dimension gender as the source publishes it.

    The CRM value wins only when an ERP value exists and differs; otherwise the
    ERP value, or n/a when there is none. So a matched customer keeps the CRM
    gender and an unmatched one gets n/a: ERP never fills a gap.
    """
    crm, erp = col_(crm), col_(erp)
    return F.when(erp.isNotNull() & (crm != erp), crm).otherwise(F.coalesce(erp, F.lit(NOT_AVAILABLE)))


def merge_gender_corrected(crm: Column | str, erp: Column | str) -> Column:
    """First of CRM and ERP gender that is neither NULL nor n/a, else n/a."""
    crm, erp = col_(crm), col_(erp)
    return (F.when(_known(crm), crm).when(_known(erp), erp)
            .otherwise(F.lit(NOT_AVAILABLE)))


def _known(v: Column) -> Column:
    return v.isNotNull() & (v != F.lit(NOT_AVAILABLE))
