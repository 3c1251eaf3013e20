"""Text-to-number parsing that never fails a job on junk input.

Casting through ``double`` would corrupt ids above 2**53 and accept forms such
as ``1d`` or ``NaN``; the patterns below accept plain decimal notation only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole-valued decimal: digits with an optional all-zero fraction ("7", "7.0", "7.").
WHOLE_NUMBER = r"^[+-]?\d+(\.0*)?$"
# Any plain decimal number: "12", "12.34", ".5", "-3.".
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def parse_whole_number(c: Column | str) -> Column:
    """Trimmed text holding a whole-valued decimal number to a long; else null."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when(t.rlike(WHOLE_NUMBER), F.substring_index(t, ".", 1).try_cast("long"))


def parse_decimal_number(c: Column | str) -> Column:
    """Trimmed text holding a plain decimal number to a double; else null (NaN included)."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
