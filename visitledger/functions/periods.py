"""Monthly pay periods, anchored on the day after a worker's training.

Each boundary is computed from the anchor date rather than from the previous boundary, so a short month
does not cause later boundaries to drift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import add_months, date_add, month, year


def period_start(training_date: Column, period_no: Column) -> Column:
    return add_months(date_add(training_date, 1), period_no)


def period_end(training_date: Column, period_no: Column) -> Column:
    """Return the period's exclusive end date, which is also its payment due date."""
    return period_start(training_date, period_no + 1)


def period_number(training_date: Column, date: Column) -> Column:
    """Return the zero-based index of the period containing ``date``, equal to the number of periods closed by then."""
    anchor = date_add(training_date, 1)
    months = (year(date) - year(anchor)) * 12 + month(date) - month(anchor)
    return months - (add_months(anchor, months) > date).cast("int")
