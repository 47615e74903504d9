"""The address ranges that a client address lies in."""

from __future__ import annotations

import ipaddress
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# Ship these helpers to Python workers by value, so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Prefix lengths of the ranges looked at, longest first, for each version of the protocol.
PREFIX_LENGTHS = {4: (32, 24, 16, 8), 6: (128, 64, 48, 32)}


def networks(ip: str | None) -> list[str] | None:
    """First address and prefix length of each range holding ``ip``, such as ``10.1.2.0/24``, longest prefix first.

    None for host names and other texts.  All spellings of an IPv6 address give the same ranges.
    """
    try:
        address = ipaddress.ip_address(ip or "")
    except ValueError:
        return None
    if "%" in str(ip):  # An interface name, which is no part of an address.
        return None
    bits, number = address.max_prefixlen, int(address)
    kind = type(address)
    return [
        f"{kind(number >> (bits - length) << (bits - length)).exploded}/{length}" for length in PREFIX_LENGTHS[address.version]
    ]


@pandas_udf(ArrayType(StringType()))
def address_networks(ips: pd.Series) -> pd.Series:
    """``networks`` for a column of addresses; meant for distinct addresses, not for raw lines."""
    return ips.map(networks)
