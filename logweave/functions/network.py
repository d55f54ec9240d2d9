"""IPv4 addresses as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four dot-separated groups of one to three digits.
IPV4_SHAPE = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ip_number(ip: Column) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for a dotted IPv4 address, else NULL.

    Each octet must be 0..255; spaces, missing or extra octets and larger
    values give NULL.
    """
    octets = [F.regexp_extract(ip, IPV4_SHAPE, i).try_cast("long") for i in range(1, 5)]
    in_range = None
    for o in octets:
        term = o <= 255
        in_range = term if in_range is None else in_range & term
    value = (F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16)
             + F.shiftleft(octets[2], 8) + octets[3])
    return F.when(ip.rlike(IPV4_SHAPE) & in_range, value)
