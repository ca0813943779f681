"""Date keys, listing URLs and display-time parsing as column expressions.

Display strings are shown in Korea time (UTC+9).  Parsed values are built
with an explicit zone so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_, strip_space

# The zone of every display string and of the "crawl day" of a fetch.
DISPLAY_ZONE = "+09:00"
DISPLAY_OFFSET_SECONDS = 9 * 3600

# Display formats, one per (feed, field), as anchored regular expressions over
# ASCII digits.  Groups: year, month, day, [meridiem,] hour, minute.
FORUM_POST_TIME = r"^([0-9]{4})\.([0-9]{2})\.([0-9]{2}) ([0-9]{2}):([0-9]{2})$"  # 2024.01.11 15:55
FORUM_COMMENT_TIME = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{2}) ([0-9]{2}):([0-9]{2})$"  # 24.01.12 01:02
NEWS_POST_TIME = r"^([0-9]{4})\.([0-9]{2})\.([0-9]{2})\. (오전|오후) ([0-9]{1,2}):([0-9]{2})$"  # 2024.03.16. 오전 8:02
NEWS_COMMENT_TIME = r"^([0-9]{4})\.([0-9]{2})\.([0-9]{2})\. ([0-9]{2}):([0-9]{2})$"  # 2024.03.17. 22:55

# Meridiem words of the news post format: morning and afternoon.
MORNING, AFTERNOON = "오전", "오후"


def batch_key(run_date: Column | str, day_offset: Column | int) -> Column:
    """``yyyyMMdd`` of the run day less ``day_offset`` days (proleptic Gregorian)."""
    offset = F.lit(day_offset) if isinstance(day_offset, int) else col_(day_offset)
    return F.date_format(F.date_sub(col_(run_date), offset), "yyyyMMdd")


def listing_url(template: Column | str, key: Column | str) -> Column:
    """A listing URL template with every ``{key}`` replaced by the batch key."""
    return F.replace(col_(template), F.lit("{key}"), col_(key))


def key_to_date(key: Column | str) -> Column:
    """The date of a ``yyyyMMdd`` key; null when it is not eight digits of a real date."""
    k = col_(key)
    return F.when(
        k.rlike(r"^[0-9]{8}$"),
        F.try_make_timestamp_ntz(
            k.substr(1, 4).cast("int"), k.substr(5, 2).cast("int"), k.substr(7, 2).cast("int"),
            F.lit(0), F.lit(0), F.lit(0),
        ).cast("date"),
    )


def display_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC+9, independent of the session zone."""
    seconds = F.unix_seconds(col_(ts)) + F.lit(DISPLAY_OFFSET_SECONDS)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def week_start(day: Column | str) -> Column:
    """The Monday on or before ``day``."""
    d = col_(day)
    return F.date_sub(d, F.weekday(d))


def _wall_time(year, month, day, hour, minute) -> Column:
    """A UTC+9 wall time as an instant; null when it is not a real date and time."""
    return F.try_make_timestamp(year, month, day, hour, minute, F.lit(0).cast("decimal(8,6)"), F.lit(DISPLAY_ZONE))


def _group(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx)


def _int_group(s: Column, pattern: str, idx: int) -> Column:
    return _group(s, pattern, idx).cast("int")


def parse_forum_post_time(text: Column | str) -> Column:
    s = strip_space(text)
    p = FORUM_POST_TIME
    ts = _wall_time(*(_int_group(s, p, i) for i in range(1, 6)))
    return F.when(s.rlike(p), ts)


def parse_forum_comment_time(text: Column | str) -> Column:
    s = strip_space(text)
    p = FORUM_COMMENT_TIME
    ts = _wall_time(_int_group(s, p, 1) + F.lit(2000), *(_int_group(s, p, i) for i in range(2, 6)))
    return F.when(s.rlike(p), ts)


def parse_news_post_time(text: Column | str) -> Column:
    s = strip_space(text)
    p = NEWS_POST_TIME
    h12 = _int_group(s, p, 5)
    hour = F.when(h12 == 12, F.lit(0)).otherwise(h12) + F.when(_group(s, p, 4) == AFTERNOON, F.lit(12)).otherwise(F.lit(0))
    ts = _wall_time(_int_group(s, p, 1), _int_group(s, p, 2), _int_group(s, p, 3), hour, _int_group(s, p, 6))
    return F.when(s.rlike(p) & h12.between(1, 12), ts)


def parse_news_comment_time(text: Column | str) -> Column:
    s = strip_space(text)
    p = NEWS_COMMENT_TIME
    ts = _wall_time(*(_int_group(s, p, i) for i in range(1, 6)))
    return F.when(s.rlike(p), ts)


def parse_display_time(feed: Column | str, field: str, text: Column | str) -> Column:
    """Parse a display string of ``field`` ('datetime' or 'c_datetime') by the feed's format."""
    f = col_(feed)
    if field == "datetime":
        return F.when(f == "forum", parse_forum_post_time(text)).when(f == "news", parse_news_post_time(text))
    if field == "c_datetime":
        return F.when(f == "forum", parse_forum_comment_time(text)).when(f == "news", parse_news_comment_time(text))
    raise ValueError(f"unknown display field {field!r}")


def parse_display_time_by_field(feed: Column | str, field: Column | str, text: Column | str) -> Column:
    """As ``parse_display_time`` with the field name given as a column."""
    fld = col_(field)
    return F.when(fld == "datetime", parse_display_time(feed, "datetime", text)).when(
        fld == "c_datetime", parse_display_time(feed, "c_datetime", text)
    )
