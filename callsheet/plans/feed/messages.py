"""Helpers for classifying and ordering change feed messages.

A message is either an upsert with a person's full state or a delete. Messages may be duplicated,
days late or out of order, and the feed may be heavily skewed towards a single person.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.operators.aggregates import latest_per_key
from callsheet.rules import is_complete

UPDATE_ORDER = ("changed_at", "update_id")
LATE_ARRIVAL_THRESHOLD = datetime.timedelta(hours=1)


def is_delete() -> Column:
    """True for messages that delete the person."""
    return F.col("change_type") == "delete"


def is_valid_upsert() -> Column:
    """True for upserts that pass the cleaned table's completeness check."""
    return ~is_delete() & is_complete()


def is_late() -> Column:
    """True for messages received more than an hour after their event time."""
    return F.col("received_at") > F.col("changed_at") + F.lit(LATE_ARRIVAL_THRESHOLD)


def received_date() -> Column:
    """Return the date on which a message was received."""
    return F.col("received_at").cast("date")


def last_updates(updates: DataFrame) -> DataFrame:
    """Return each person's latest message by event time, regardless of arrival time."""
    return latest_per_key(updates, ["person_id"], UPDATE_ORDER)
