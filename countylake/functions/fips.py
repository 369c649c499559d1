"""County code (FIPS) expressions.

A county code is 2 state digits and 3 county digits.  As text it keeps its
leading zeros; as an integer, states below 10 give 4 digits.  Sources carry it
as an integer, as one 5-character string, or as two strings (state, county).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIPS_PATTERN = r"^[0-9]{5}$"


def pad_fips(code: Column | str) -> Column:
    """Cast to text and left-pad with zeros to 5 characters; a longer code stays whole."""
    text = fips_text(code)
    return F.when(F.length(text) < 5, F.lpad(text, 5, "0")).otherwise(text)


def cut_fips(code: Column | str) -> Column:
    """Like :func:`pad_fips`, but a longer code is cut to its first 5 characters, as SQL ``LPAD`` does."""
    return F.lpad(fips_text(code), 5, "0")


def fips_text(code: Column | str) -> Column:
    """The unpadded decimal text of an integer code (4 digits below state 10)."""
    c = F.col(code) if isinstance(code, str) else code
    return c.cast("string")


def county_code(state_fips: Column | str, county_fips: Column | str) -> Column:
    """State code followed by county code; null if either part is null."""
    s = F.col(state_fips) if isinstance(state_fips, str) else state_fips
    c = F.col(county_fips) if isinstance(county_fips, str) else county_fips
    return F.concat(s, c)


def is_well_formed_text(code: Column) -> Column:
    return code.rlike(FIPS_PATTERN)


def is_well_formed_int(code: Column) -> Column:
    return code.between(1, 99999)
