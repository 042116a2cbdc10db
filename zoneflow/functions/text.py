"""Derived text columns: code recoding, decree keys and display labels.

PostgreSQL's ``concat`` skips NULL arguments while Spark's returns NULL, so
NULL-skipping joins use ``concat_ws``; labels that must turn NULL when a part
is NULL use ``concat``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text given to a legacy code that has no model equivalent.  The misspelling
# "Attibut" is part of the established value and must be kept.
UNMAPPED_ZONE = "Umbauproblem: Nicht behandelte Codierung von Attibut [zone]"
UNMAPPED_TYP = "Umbauproblem: Nicht behandelte Codierung von Attibut [typ]"

# Legacy zone codes to model zone types (compared after trimming spaces).
ZONE_CODES = {"GZ1": "S1", "GZ2": "S2", "GZ2B": "S2", "GZ3": "S3"}
# Legacy inflow-sector codes to model sector types.
INFLOW_CODES = {"Zo": "Zo", "Zu": "Zu"}
# Legacy protection-sector codes to model sector types.
PROTECTION_CODES = {"B": "UB", "O": "Ao", "U": "Au"}

# Zones decided before this date fall under the old law.
OLD_LAW_CUTOFF = datetime.date(2001, 1, 1)

CANTON = "SO"
IN_FORCE = "inKraft"
LANGUAGE = "de"
AREAL_TYPE = "Areal"


def recode(c: Column, mapping: dict[str, str], fallback: str) -> Column:
    """Map ``trim(c)`` through ``mapping``; anything else, NULL included, gets ``fallback``."""
    t = F.trim(c)
    expr = None
    for code, value in mapping.items():
        expr = (F.when if expr is None else expr.when)(t == F.lit(code), F.lit(value))
    return expr.otherwise(F.lit(fallback))


def old_law_flag(d: Column, cutoff: datetime.date = OLD_LAW_CUTOFF) -> Column:
    """True before the cut-off date, false otherwise (NULL included)."""
    return F.when(d < F.lit(cutoff), F.lit(True)).otherwise(F.lit(False))


def decree_key(d: Column, nr: Column) -> Column:
    """``<year>$<number>``, a NULL number leaving the bare year."""
    return F.concat_ws("$", F.year(d).cast("string"), nr.cast("string"))


def decree_label(d: Column, nr: Column) -> Column:
    """``<year>/<number>`` with NULL parts skipped, ``''`` when both are NULL."""
    return F.concat_ws("/", F.year(d).cast("string"), nr.cast("string"))


def lineage_note(fid: Column, part: Column, source: Column | None = None) -> Column:
    """``Altdaten-FID: 7-1``, or ``Altdaten-FID (gsab): 7-1`` when a source is given."""
    if source is None:
        return F.concat_ws("", F.lit("Altdaten-FID: "), fid.cast("string"), F.lit("-"), part.cast("string"))
    return F.concat_ws(
        "",
        F.lit("Altdaten-FID ("),
        source,
        F.lit("): "),
        fid.cast("string"),
        F.lit("-"),
        part.cast("string"),
    )


def run_timestamp(as_of: datetime.datetime | None = None) -> Column:
    """One timestamp for the whole run: ``current_timestamp`` or a pinned value."""
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def document_label(abkuerzung: Column, titel: Column, nr: Column, t_id: Column) -> Column:
    """Abbreviation or type, a space, then number or key; NULL without abbreviation and type."""
    return F.concat(F.coalesce(abkuerzung, titel), F.lit(" "), F.coalesce(nr, t_id.cast("string")))


def zone_label(typ: Column, t_id: Column) -> Column:
    return F.concat(typ, F.lit(" (ID: "), t_id.cast("string"), F.lit(")"))


def sector_label(typ: Column, t_id: Column) -> Column:
    return F.concat(typ, F.lit(" (id: "), t_id.cast("string"), F.lit(")"))


def status_label(d: Column, status: Column) -> Column:
    """``01.03.1999 - inKraft``; NULL when either part is NULL."""
    return F.concat(F.date_format(d, "dd.MM.yyyy"), F.lit(" - "), status)
