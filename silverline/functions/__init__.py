"""Column builders: pure expressions that stay inside whole-stage code generation (no Python UDFs)."""

from silverline.functions.dates import (
    clock_hour,
    day_first_date,
    file_quarter_label,
    quarter_label,
)
from silverline.functions.numeric import is_present, nan_to_null
from silverline.functions.text import base_name, char_count, fold_spaces

__all__ = [
    "base_name",
    "char_count",
    "clock_hour",
    "day_first_date",
    "file_quarter_label",
    "fold_spaces",
    "is_present",
    "nan_to_null",
    "quarter_label",
]
