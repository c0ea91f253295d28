"""Money conventions of the portfolio: reporting currency, lump sums, returns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units value that marks a lump-sum holding with no unit count: its price is
# the total paid, and the instrument's price is the total current value.
LUMP = 999999

# Currencies that convert to NOK, the reporting currency.  Codes compare
# exactly, so a lower-case 'usd' does not convert.
NOK, USD, KRW = "NOK", "USD", "KRW"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_nok(price: Column | str, currency: Column | str,
           usdnok: Column | str, nokkrw: Column | str) -> Column:
    """Convert a price to NOK.

    NOK stays as it is, USD is multiplied by NOK-per-USD and KRW is divided by
    KRW-per-NOK.  A missing rate, a zero divisor or any other currency gives
    NULL.
    """
    p, cur = _col(price), _col(currency)
    return (F.when(cur == NOK, p)
            .when(cur == USD, p * _col(usdnok))
            .when(cur == KRW, F.try_divide(p, _col(nokkrw))))


def is_lump(units: Column | str) -> Column:
    return _col(units) == F.lit(LUMP)


def line_cost(price: Column | str, units: Column | str) -> Column:
    """Cash of one trade: the price itself for a lump sum, else price times units."""
    return F.when(is_lump(units), _col(price)).otherwise(_col(price) * _col(units))


def share_pct(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100``; NULL when either is NULL or the total is 0."""
    return F.try_divide(_col(part), _col(total)) * F.lit(100.0)
