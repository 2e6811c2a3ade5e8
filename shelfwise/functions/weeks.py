"""Week-id handling.

A week id is ``W`` followed by digits (``W017``); week 1 starts on Monday
2024-01-01.  Lines whose id does not parse fall back to the date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import FIRST_WEEK_START

WEEK_ID_PATTERN = r"^[Ww][0-9]+$"


def week_id_is_wellformed(week_id: Column) -> Column:
    return F.coalesce(F.trim(week_id).rlike(WEEK_ID_PATTERN), F.lit(False))


def week_num_from(week_id: Column, date: Column) -> Column:
    """Week number from the trimmed id when it is W plus digits, else from the date."""
    trimmed = F.trim(week_id)
    from_id = F.when(trimmed.rlike(WEEK_ID_PATTERN), F.substring(trimmed, 2, 1 << 30).try_cast("int"))
    from_date = (F.floor(F.datediff(date, F.lit(FIRST_WEEK_START).cast("date")) / 7) + 1).cast("int")
    return F.coalesce(from_id, from_date).cast("int")


def week_id_from(week_num: Column) -> Column:
    """``W`` plus the week number in (at least) three digits."""
    usual = F.concat(F.lit("W"), F.lpad(week_num.cast("string"), 3, "0"))
    return F.when(week_num.between(0, 999), usual).otherwise(F.format_string("W%03d", week_num))
