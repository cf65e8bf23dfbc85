"""Feed timestamps: ``EEE MMM dd HH:mm:ss Z yyyy`` in English.

Spark refuses the weekday field in parse patterns, so the text is first
checked against a strict pattern and then parsed without its weekday.  The
calendar date is taken from the written fields, not from the UTC instant, so
``Wed Oct 10 23:19:24 -0500 2018`` is dated 10 October even though it is
already the 11th in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day and month abbreviations of the feed's timestamp format.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

FEED_TIME_REGEX = (
    "^(?:" + "|".join(WEEKDAYS) + ") (?:" + "|".join(MONTHS) + ")"
    " [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\\z"
)


def feed_instant(raw: Column) -> Column:
    """The instant a feed timestamp names, or null if it does not match the format."""
    parsed = F.try_to_timestamp(F.substring(raw, 5, 1 << 20), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(raw.rlike(FEED_TIME_REGEX), parsed)


def feed_local_date(raw: Column) -> Column:
    """The calendar date written in a feed timestamp (its own offset), or null."""
    fields = F.concat_ws(" ", F.substring(raw, 5, 6), F.substring(raw, -4, 4))
    return F.when(feed_instant(raw).isNotNull(), F.try_to_date(fields, "MMM dd yyyy"))
