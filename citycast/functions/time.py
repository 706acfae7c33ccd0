"""Epoch seconds rendered as UTC text in any session time zone.

Dates and times of day are computed from the seconds by integer arithmetic
(days since 1970-01-01 and seconds into the day), so no session zone or
daylight-saving rule takes part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def epoch_date(seconds: Column) -> Column:
    """Epoch seconds as the UTC date 'yyyy-MM-dd'; null for days that no date can hold."""
    days = F.floor(seconds / _DAY).try_cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")


def epoch_hour(seconds: Column) -> Column:
    """Epoch seconds as the UTC time of day 'HH:mm:ss'."""
    sod = F.pmod(seconds, F.lit(_DAY))
    text = F.format_string("%02d:%02d:%02d", (sod / 3600).cast("int"),
                           ((sod % 3600) / 60).cast("int"), (sod % 60).cast("int"))
    return F.when(seconds.isNotNull(), text)


def epoch_datetime(seconds: Column) -> Column:
    """Epoch seconds as UTC 'yyyy-MM-dd HH:mm:ss'; null stays null."""
    return F.concat(epoch_date(seconds), F.lit(" "), epoch_hour(seconds))
