"""Tidying of free-text store attributes such as the city name.

City names arrive in mixed case and with stray blanks. Whitespace here is
Unicode white space (the `(?U)` flag of Java regular expressions), so a
no-break space counts as a blank too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squeeze_spaces(text: str | Column) -> Column:
    """Surrounding white space removed and inner runs reduced to one space."""
    t = F.regexp_replace(_col(text), _EDGE_SPACE, "")
    return F.regexp_replace(t, _INNER_SPACE, " ")


def city_key(city: str | Column) -> Column:
    """Comparison key of a city: squeezed and lower-cased; empty becomes null."""
    return F.nullif(F.lower(squeeze_spaces(city)), F.lit(""))


def title_city(city: str | Column) -> Column:
    """Display form of a city: squeezed, each word capitalised, the rest lower."""
    return F.initcap(squeeze_spaces(city))


def tidy_code(text: str | Column) -> Column:
    """Codes such as a state: surrounding blanks removed, upper-cased."""
    return F.upper(F.regexp_replace(_col(text), _EDGE_SPACE, ""))
