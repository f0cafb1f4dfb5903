"""Column expressions shared by the operators: keys, prices, percentages,
service outcomes and UTC calendar arithmetic. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from coverlens.functions.keys import KEY, normalize_keys, null_as_empty
from coverlens.functions.outcomes import attempt_outcome, processed_items
from coverlens.functions.text import normal_text, strip_unicode_space
from coverlens.functions.timeutil import utc_date, utc_trunc

__all__ = [
    "KEY",
    "attempt_outcome",
    "normal_text",
    "normalize_keys",
    "null_as_empty",
    "processed_items",
    "strip_unicode_space",
    "utc_date",
    "utc_trunc",
]
