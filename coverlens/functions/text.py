"""Unicode-aware white space handling.

Spark's ``trim`` removes ASCII spaces only; these expressions treat every
Unicode white space character as white space, as the Python ``str`` methods
do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, the characters for which Python's str.isspace is true:
# tab, line feed, vertical tab, form feed, carriage return, the file, group,
# record and unit separators, space, next line, no-break space, ogham space
# mark, en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space and ideographic space.
_WS = (
    "[\\x{9}-\\x{d}\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)


def strip_unicode_space(c: Column) -> Column:
    """The text without white space at either end."""
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def normal_text(c: Column) -> Column:
    """Trimmed, inner white space runs collapsed to one space, lower-cased."""
    collapsed = F.regexp_replace(strip_unicode_space(c), f"{_WS}+", " ")
    return F.lower(collapsed)


def has_edge_space(c: Column) -> Column:
    """True when the text starts or ends with white space."""
    return c.rlike(f"^{_WS}|{_WS}$")
