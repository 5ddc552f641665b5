"""Text cleaning for landing fields and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a field: space, tab, line breaks, form feed and
# vertical tab.
_WHITE = r"[ \t\r\n\f\x0B]"


def strip_white(c: Column) -> Column:
    """Removes white space from both ends of a string."""
    return F.regexp_replace(c, rf"^{_WHITE}+|{_WHITE}+$", "")


# One regular expression does the whole field cleaning: optional white space, then either a
# double-quoted body (quotes removed, inner white space trimmed) or the bare text.
_FIELD = rf'^{_WHITE}*(?:"{_WHITE}*(.*?){_WHITE}*"|(.*?)){_WHITE}*$'


def clean_field(c: Column) -> Column:
    """Landing field cleaning: trim, remove one pair of surrounding double quotes, trim
    again; an empty result is NULL."""
    return F.nullif(F.regexp_replace(c, _FIELD, "$1$2"), F.lit(""))


def normalised_identifier(c: Column) -> Column:
    """Identifier value compared case-insensitively and without surrounding white space;
    blank values become NULL."""
    v = F.lower(strip_white(c))
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)
