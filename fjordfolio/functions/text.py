"""Column functions that clean text cells typed by hand into a spreadsheet.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space (U+2000-U+200A), line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space.
UNICODE_WHITESPACE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680"
                      "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                      "\u2028\u2029\u202f\u205f\u3000")


def strip_unicode(c: Column | str) -> Column:
    """Remove surrounding Unicode whitespace; inner text, case and NULL stay.

    ``trim(BOTH chars FROM text)`` drops any run of the listed characters at
    either end in one pass, without a regular expression.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(UNICODE_WHITESPACE))


def clean_cell(c: Column | str) -> Column:
    """Strip surrounding Unicode whitespace and turn an empty cell into NULL."""
    return F.nullif(strip_unicode(c), F.lit(""))
