"""Clock arithmetic on integer nanosecond columns.

Wall times stay integers until the last step: dividing an epoch-nanosecond long
by a double would lose digits, so every conversion uses integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_US = 1_000
NS_PER_MS = 1_000_000
NS_PER_S = 1_000_000_000
NS_PER_HOUR = 3_600 * NS_PER_S
NS_PER_DAY = 24 * NS_PER_HOUR


def floor_div(name: str, n: int) -> Column:
    """Floor division of a long column by a positive integer constant."""
    return F.expr(f"(`{name}` - pmod(`{name}`, {int(n)})) div {int(n)}")


def ns_to_timestamp(name: str = "ts_wall_ns") -> Column:
    """Epoch nanoseconds to a microsecond-precision timestamp, truncating."""
    return F.timestamp_micros(floor_div(name, NS_PER_US))



def utc_date_key(name: str = "ts_wall_ns") -> Column:
    """UTC calendar date of epoch nanoseconds as 'YYYY-MM-DD' (independent of session zone)."""
    return F.date_from_unix_date(floor_div(name, NS_PER_DAY).cast("int")).cast("string")


def utc_hour_key(name: str = "ts_wall_ns") -> Column:
    """Two-digit UTC hour of epoch nanoseconds, truncated, never rounded."""
    return F.lpad(F.pmod(floor_div(name, NS_PER_HOUR), F.lit(24)).cast("string"), 2, "0")

