"""Provider types and the output routing order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered classification rules: a collection whose upper-cased name contains
# the marker holds that provider type; the first matching rule wins.
# PHY physicians, DEN dentists, PHA pharmacies, HOS hospitals, FAC other facilities.
PROVIDER_RULES = (
    ("HCP_PRVDR_P", "PHY"),
    ("HCP_PRVDR_D", "DEN"),
    ("HCP_PRVDR_R", "PHA"),
    ("HCP_PRVDR_F", "HOS"),
    ("HCP_PRVDR_O", "FAC"),
)

TYPE_CODES = tuple(code for _, code in PROVIDER_RULES)


def provider_type(collection: Column, rules=PROVIDER_RULES) -> Column:
    """The provider type of a collection, or null when no rule matches."""
    upper = F.upper(collection)
    expr = None
    for marker, code in rules:
        cond = upper.contains(marker)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def type_label(type_code: Column, name: Column) -> Column:
    """``<type> @ <name>``; null when the type is null."""
    return F.when(type_code.isNotNull(), F.concat(type_code, F.lit(" @ "), name))
