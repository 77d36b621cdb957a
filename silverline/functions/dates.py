"""Calendar parsing that never fails a run: malformed text gives NULL instead of an ANSI-mode error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole text of two-digit day, two-digit month and four-digit year, e.g. 29/02/2016.
DAY_FIRST_PATTERN = r"^\d{2}/\d{2}/\d{4}\z"
# A clock time H:MM, HH:MM or HH:MM:SS with hour 0-23 and minute and second 0-59.
CLOCK_PATTERN = r"^([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?\z"
# A file name that starts with its survey year and quarter, e.g. 2015%20Q2%20spring...
FILE_QUARTER_PATTERN = r"^(\d{4})%20Q([1-4])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first_date(c: Column | str) -> Column:
    """``dd/MM/yyyy`` text to a date; anything else, or an impossible day such as 31/02, gives NULL."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "dd/MM/yyyy"))


def clock_hour(c: Column | str) -> Column:
    """Hour (0-23) of a clock-time text; ranges such as ``0600 - 0615`` or ``24:00:00`` give NULL."""
    c = _col(c)
    return F.when(c.rlike(CLOCK_PATTERN), F.split(c, ":").getItem(0).cast("int"))


def quarter_label(d: Column | str) -> Column:
    """``YYYY Qn`` for a date."""
    d = _col(d)
    return F.format_string("%04d Q%d", F.year(d), F.quarter(d))


def file_quarter_label(name: Column | str) -> Column:
    """``YYYY Qn`` read from the start of a raw count file name such as ``2015%20Q2%20spring (Apr-Jun).csv``."""
    name = _col(name)
    return F.when(
        name.rlike(FILE_QUARTER_PATTERN),
        F.concat(
            F.regexp_extract(name, FILE_QUARTER_PATTERN, 1),
            F.lit(" Q"),
            F.regexp_extract(name, FILE_QUARTER_PATTERN, 2),
        ),
    )
