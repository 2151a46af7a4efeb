"""Address spelling helpers.

Feeds spell the same address in checksummed and lower case; every join key in
this library is the lower-case form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The all-zero address: the sender of a mint and the receiver of a burn.
ZERO = "0x" + "0" * 40

ADDRESS_PATTERN = "^0x[0-9a-fA-F]{40}$"


def lower_addr(col: str | Column) -> Column:
    """Lower-case, trimmed form of an address column (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def is_address(col: str | Column) -> Column:
    """True when the value is ``0x`` followed by exactly 40 hex digits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(ADDRESS_PATTERN), F.lit(False))
