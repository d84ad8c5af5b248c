"""IPv4 text to its unsigned 32-bit number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|0[0-9]{1,2})"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def ip_to_number(c) -> Column:
    """Four dot-separated decimal parts 0-255 give ``a*2^24 + b*2^16 + c*2^8 + d``.

    Anything else (missing parts, values over 255, signs, white space) gives null.
    """
    c = F.col(c) if isinstance(c, str) else c
    parts = F.split(c, r"\.", -1)
    number = (F.get(parts, 0).cast("bigint") * F.lit(16777216)
              + F.get(parts, 1).cast("bigint") * F.lit(65536)
              + F.get(parts, 2).cast("bigint") * F.lit(256)
              + F.get(parts, 3).cast("bigint"))
    return F.when(c.rlike(IPV4_PATTERN), number)
