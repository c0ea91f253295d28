"""Column-level building blocks: text cleaning, strict parsing, money rules."""

from fjordfolio.functions.money import (KRW, LUMP, NOK, USD, is_lump, line_cost,
                                        share_pct, to_nok)
from fjordfolio.functions.text import clean_cell, strip_unicode

__all__ = [
    "KRW", "LUMP", "NOK", "USD", "clean_cell",
    "is_lump", "line_cost",
     "share_pct", "strip_unicode",
    "to_nok",
]
