"""Reports over the final daily batches and the warehouse tables.

Every report is a function of ``(spark, data_dir)`` returning a DataFrame
plan over the stored tables; nothing is collected.  "Final batches" are the
latest landing of each (feed, batch_key).  Beside each report is its
check SQL for DuckDB (``<NAME>_SQL``), which the tests compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import display_day, key_to_date, parse_display_time, week_start
from ..functions.text import code_points, dup_hash, nfc, normalized_comment, row_digest, words
from ..operators.comments import COMMENT_KEY, comment_rows, display_wall_parts, distinct_comments, top_n
from ..operators.dedup import is_incomplete, keyed_batch
from ..operators.quantiles import nearest_rank
from ..schemas import CONTENT_COLUMNS
from ..session import work_folder
from ..sources.snapshots import SnapshotTable
from ..sources.tables import both_histories, daily_batches
from .loads import COMPLETE_SQL, LATEST_LANDING_SQL, latest_batches

# ---------------------------------------------------------------------------
# SQL building blocks shared by the check queries
# ---------------------------------------------------------------------------

# Unicode whitespace (Java White_Space plus U+001C..U+001F) as an RE2 class.
WS_CLASS = r"[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

LATEST_CTE = f"latest AS ({LATEST_LANDING_SQL})"

COMMENT_NOT_NULL_SQL = "url IS NOT NULL AND c_author IS NOT NULL AND c_datetime IS NOT NULL AND c_content IS NOT NULL"

CMT_CTE = f"""cmt AS (
  SELECT feed, url, c_author, c_datetime, c_content, min(batch_key) AS first_key
  FROM latest WHERE {COMMENT_NOT_NULL_SQL}
  GROUP BY feed, url, c_author, c_datetime, c_content)"""


def _sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def _sql_normalized(expr: str) -> str:
    return _sql_trim(f"regexp_replace(nfc_normalize({expr}), '{WS_CLASS}+', ' ', 'g')")


def _sql_wall_time(feed: str, field: str, text: str) -> str:
    """SQL for the naive UTC+9 wall time of a display string (NULL when it does not parse)."""
    s = _sql_trim(text)
    fp = r"([0-9]{4})\.([0-9]{2})\.([0-9]{2}) ([0-9]{2}):([0-9]{2})"
    fc = r"([0-9]{2})\.([0-9]{2})\.([0-9]{2}) ([0-9]{2}):([0-9]{2})"
    np_ = r"([0-9]{4})\.([0-9]{2})\.([0-9]{2})\. (오전|오후) ([0-9]{1,2}):([0-9]{2})"
    nc = r"([0-9]{4})\.([0-9]{2})\.([0-9]{2})\. ([0-9]{2}):([0-9]{2})"

    def g(p, i):
        return f"regexp_extract({s}, '^{p}$', {i})"

    def strp(y, mo, d, h, mi):
        return f"try_strptime({y} || '-' || {mo} || '-' || {d} || ' ' || {h} || ':' || {mi}, '%Y-%m-%d %H:%M')"

    h12 = f"CAST({g(np_, 5)} AS INTEGER)"
    news_hour = (
        f"CAST((CASE WHEN {h12} = 12 THEN 0 ELSE {h12} END) + (CASE WHEN {g(np_, 4)} = '오후' THEN 12 ELSE 0 END) AS VARCHAR)"
    )
    forum_post = strp(g(fp, 1), g(fp, 2), g(fp, 3), g(fp, 4), g(fp, 5))
    forum_cmt = strp(f"CAST(2000 + CAST({g(fc, 1)} AS INTEGER) AS VARCHAR)", g(fc, 2), g(fc, 3), g(fc, 4), g(fc, 5))
    news_post = strp(g(np_, 1), g(np_, 2), g(np_, 3), news_hour, g(np_, 6))
    news_cmt = strp(g(nc, 1), g(nc, 2), g(nc, 3), g(nc, 4), g(nc, 5))
    if field == "datetime":
        return (
            f"(CASE WHEN {feed} = 'forum' AND regexp_full_match({s}, '{fp}') THEN {forum_post} "
            f"WHEN {feed} = 'news' AND regexp_full_match({s}, '{np_}') AND {h12} BETWEEN 1 AND 12 THEN {news_post} END)"
        )
    return (
        f"(CASE WHEN {feed} = 'forum' AND regexp_full_match({s}, '{fc}') THEN {forum_cmt} "
        f"WHEN {feed} = 'news' AND regexp_full_match({s}, '{nc}') THEN {news_cmt} END)"
    )


def _sql_week(key: str) -> str:
    return f"CAST(date_trunc('week', try_strptime({key}, '%Y%m%d')) AS DATE)"


# ---------------------------------------------------------------------------
# Volume and rankings
# ---------------------------------------------------------------------------

DAILY_FEED_VOLUME_SQL = f"""
WITH {LATEST_CTE}
SELECT feed, batch_key, count(*) AS "rows", count(DISTINCT url) AS posts,
       count(DISTINCT CASE WHEN {COMMENT_NOT_NULL_SQL} THEN (url, c_author, c_datetime, c_content) END) AS comments,
       count(DISTINCT c_author) AS authors,
       count(*) FILTER (WHERE {COMPLETE_SQL}) AS complete_rows
FROM latest GROUP BY feed, batch_key
"""


def daily_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day of the final batch: rows, posts, distinct comments, authors, complete rows."""
    latest = latest_batches(spark, data_dir)
    return latest.groupBy("feed", "batch_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("url").alias("posts"),
        F.countDistinct("url", "c_author", "c_datetime", "c_content").alias("comments"),
        F.countDistinct("c_author").alias("authors"),
        F.count_if(~is_incomplete()).alias("complete_rows"),
    )


TOP_THREADS_DAILY_SQL = f"""
WITH {LATEST_CTE},
per AS (
  SELECT feed, batch_key, url,
         count(DISTINCT CASE WHEN {COMMENT_NOT_NULL_SQL} THEN (url, c_author, c_datetime, c_content) END) AS comments,
         max(title) AS title
  FROM latest GROUP BY feed, batch_key, url)
SELECT feed, batch_key, CAST(rank AS INTEGER) AS rank, url, title, comments FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, batch_key ORDER BY comments DESC, url) AS rank
  FROM per WHERE comments > 0) WHERE rank <= 10
"""


def top_threads_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day, the ten posts with the most distinct comments in the final batch."""
    latest = latest_batches(spark, data_dir)
    per_url = latest.groupBy("feed", "batch_key", "url").agg(
        F.countDistinct("url", "c_author", "c_datetime", "c_content").alias("comments"),
        F.max("title").alias("title"),
    )
    ranked = top_n(per_url.filter(F.col("comments") > 0), ["feed", "batch_key"], [F.desc("comments"), F.asc("url")], 10)
    return ranked.select("feed", "batch_key", "rank", "url", "title", "comments")


TOP_COMMENTERS_SQL = f"""
WITH {LATEST_CTE},
cr AS (SELECT * FROM latest WHERE {COMMENT_NOT_NULL_SQL}),
a AS (SELECT feed, c_author, count(DISTINCT (url, c_datetime, c_content)) AS comments,
             count(DISTINCT url) AS posts, count(DISTINCT batch_key) AS active_days
      FROM cr GROUP BY feed, c_author)
SELECT feed, CAST(rank AS INTEGER) AS rank, c_author, comments, posts, active_days FROM (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY comments DESC, c_author) AS rank FROM a)
WHERE rank <= 20
"""


def top_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, the twenty authors with the most distinct comments over all days."""
    rows = comment_rows(latest_batches(spark, data_dir))
    per_author = rows.groupBy("feed", "c_author").agg(
        F.countDistinct("url", "c_datetime", "c_content").alias("comments"),
        F.countDistinct("url").alias("posts"),
        F.countDistinct("batch_key").alias("active_days"),
    )
    ranked = top_n(per_author, ["feed"], [F.desc("comments"), F.asc("c_author")], 20)
    return ranked.select("feed", "rank", "c_author", "comments", "posts", "active_days")


AUTHOR_ACTIVITY_DAILY_SQL = f"""
WITH {LATEST_CTE}, {CMT_CTE}
SELECT feed, first_key AS batch_key, c_author, count(*) AS comments, count(DISTINCT url) AS posts
FROM cmt GROUP BY feed, first_key, c_author
"""


def author_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, day and author: comments first seen that day and the posts they are on."""
    cmts = distinct_comments(latest_batches(spark, data_dir))
    return cmts.groupBy("feed", F.col("first_key").alias("batch_key"), "c_author").agg(
        F.count(F.lit(1)).alias("comments"), F.countDistinct("url").alias("posts")
    )


COMMENT_LENGTH_QUANTILES_SQL = f"""
WITH {LATEST_CTE}, {CMT_CTE},
l AS (SELECT feed, length(c_content) AS len FROM cmt),
r AS (SELECT feed, len, row_number() OVER (PARTITION BY feed ORDER BY len) AS pos,
             count(*) OVER (PARTITION BY feed) AS n FROM l)
SELECT feed, n AS comments, avg(len) AS mean_length,
       min(len) FILTER (WHERE pos * 100 >= 50 * n) AS p50,
       min(len) FILTER (WHERE pos * 100 >= 90 * n) AS p90,
       min(len) FILTER (WHERE pos * 100 >= 99 * n) AS p99,
       max(len) AS max_length
FROM r GROUP BY feed, n
"""


def comment_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact comment length distribution per feed: count, mean, nearest-rank p50/p90/p99, max."""
    lengths = distinct_comments(latest_batches(spark, data_dir)).select(
        "feed", code_points("c_content").cast("long").alias("len")
    )
    ranks = nearest_rank(lengths, ["feed"], "len", {"p50": 50, "p90": 90, "p99": 99})
    moments = lengths.groupBy("feed").agg(F.avg("len").alias("mean_length"), F.max("len").alias("max_length"))
    return ranks.join(moments, "feed").select(
        "feed", F.col("n").alias("comments"), "mean_length", "p50", "p90", "p99", "max_length"
    )


WEEKLY_TERM_FREQUENCY_SQL = f"""
WITH {LATEST_CTE}, {CMT_CTE},
t AS (SELECT feed, {_sql_week('first_key')} AS week,
             unnest(regexp_extract_all(lower(nfc_normalize(c_content)), '[\\p{{L}}\\p{{Nd}}]+')) AS token FROM cmt),
c AS (SELECT feed, week, token, count(*) AS count FROM t WHERE length(token) > 1 GROUP BY feed, week, token)
SELECT feed, week, CAST(rank AS INTEGER) AS rank, token, count FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, week ORDER BY count DESC, token) AS rank FROM c)
WHERE rank <= 20
"""


def weekly_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and week of first sight, the 20 most frequent words of new comments."""
    cmts = distinct_comments(latest_batches(spark, data_dir))
    tokens = cmts.select(
        "feed", week_start(key_to_date("first_key")).alias("week"), F.explode(words("c_content")).alias("token")
    )
    counts = tokens.groupBy("feed", "week", "token").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_n(counts, ["feed", "week"], [F.desc("count"), F.asc("token")], 20)
    return ranked.select("feed", "week", "rank", "token", "count")


# ---------------------------------------------------------------------------
# Display times
# ---------------------------------------------------------------------------

DISPLAY_TIME_PARSE_SQL = f"""
WITH v AS (
  SELECT DISTINCT feed, 'datetime' AS field, datetime AS text FROM daily_batches WHERE datetime IS NOT NULL
  UNION
  SELECT DISTINCT feed, 'c_datetime' AS field, c_datetime AS text FROM daily_batches WHERE c_datetime IS NOT NULL)
SELECT feed, field, text,
       timezone('UTC', CASE WHEN field = 'datetime' THEN {_sql_wall_time('feed', 'datetime', 'text')}
                            ELSE {_sql_wall_time('feed', 'c_datetime', 'text')} END - INTERVAL 9 HOUR) AS ts
FROM v
"""


def display_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct display string of posts and comments with its parsed UTC+9 time, or null."""
    b = daily_batches(spark, data_dir)
    posts = b.filter(F.col("datetime").isNotNull()).select("feed", F.lit("datetime").alias("field"), F.col("datetime").alias("text"))
    cmts = b.filter(F.col("c_datetime").isNotNull()).select(
        "feed", F.lit("c_datetime").alias("field"), F.col("c_datetime").alias("text")
    )
    values = posts.distinct().unionByName(cmts.distinct())
    ts = F.when(F.col("field") == "datetime", parse_display_time("feed", "datetime", "text")).otherwise(
        parse_display_time("feed", "c_datetime", "text")
    )
    return values.select("feed", "field", "text", ts.alias("ts"))


HOURLY_COMMENT_ACTIVITY_SQL = f"""
WITH {LATEST_CTE}, {CMT_CTE},
w AS (SELECT feed, {_sql_wall_time('feed', 'c_datetime', 'c_datetime')} AS wall FROM cmt)
SELECT feed, CAST(isodow(wall) AS INTEGER) AS weekday, CAST(hour(wall) AS INTEGER) AS hour, count(*) AS comments
FROM w WHERE wall IS NOT NULL GROUP BY ALL
"""


def hourly_comment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct comments per feed by weekday (1=Monday) and hour of their own UTC+9 time stamp."""
    cmts = distinct_comments(latest_batches(spark, data_dir))
    timed = cmts.select("feed", parse_display_time("feed", "c_datetime", "c_datetime").alias("ts")).filter(
        F.col("ts").isNotNull()
    )
    weekday, hour = display_wall_parts("ts")
    return timed.groupBy("feed", weekday.alias("weekday"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("comments"))


FIRST_RESPONSE_TIME_SQL = f"""
WITH {LATEST_CTE},
p AS (SELECT feed, url, {_sql_wall_time('feed', 'datetime', 'datetime')} AS pts,
             {_sql_wall_time('feed', 'c_datetime', 'c_datetime')} AS cts FROM latest),
post AS (SELECT feed, url, min(pts) AS post_time FROM p GROUP BY feed, url),
fc AS (SELECT p.feed, p.url, post.post_time, min(p.cts) AS first_comment
       FROM p JOIN post ON p.feed = post.feed AND p.url = post.url
       WHERE post.post_time IS NOT NULL AND p.cts >= post.post_time GROUP BY ALL),
m AS (SELECT feed, CAST(post_time AS DATE) AS post_day,
             CAST(floor(date_diff('second', post_time, first_comment) / 60) AS BIGINT) AS minutes FROM fc)
SELECT feed, post_day, count(*) AS posts,
       list_sort(list(minutes))[CAST(ceil(count(*) / 2.0) AS BIGINT)] AS median_minutes,
       max(minutes) AS max_minutes
FROM m GROUP BY feed, post_day
"""


def first_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and post day: posts with a comment after posting, lower-median and max minutes to it."""
    latest = latest_batches(spark, data_dir).select(
        "feed",
        "url",
        parse_display_time("feed", "datetime", "datetime").alias("pts"),
        parse_display_time("feed", "c_datetime", "c_datetime").alias("cts"),
    )
    posts = latest.groupBy("feed", "url").agg(F.min("pts").alias("post_time")).filter(F.col("post_time").isNotNull())
    firsts = (
        latest.join(posts, ["feed", "url"])
        .filter(F.col("cts") >= F.col("post_time"))
        .groupBy("feed", "url", "post_time")
        .agg(F.min("cts").alias("first_comment"))
    )
    minutes = firsts.select(
        "feed",
        display_day("post_time").alias("post_day"),
        F.floor((F.unix_seconds("first_comment") - F.unix_seconds("post_time")) / 60).cast("long").alias("minutes"),
    )
    med = nearest_rank(minutes, ["feed", "post_day"], "minutes", {"median_minutes": 50})
    mx = minutes.groupBy("feed", "post_day").agg(F.max("minutes").alias("max_minutes"))
    return med.join(mx, ["feed", "post_day"]).select(
        "feed", "post_day", F.col("n").alias("posts"), "median_minutes", "max_minutes"
    )


# ---------------------------------------------------------------------------
# Threads and authors
# ---------------------------------------------------------------------------

THREAD_DOCUMENTS_SQL = f"""
WITH {LATEST_CTE}, {CMT_CTE},
tc AS (SELECT * FROM latest WHERE title IS NOT NULL AND content IS NOT NULL),
pick AS (SELECT feed, url, batch_key AS last_key, title, datetime, content FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, url
                               ORDER BY batch_key DESC, content DESC, title DESC, datetime DESC NULLS LAST) AS rk
  FROM tc) WHERE rk = 1),
fk AS (SELECT feed, url, min(batch_key) AS first_key FROM latest GROUP BY feed, url),
cl AS (SELECT feed, url, list({{'c_author': c_author, 'c_datetime': c_datetime, 'c_content': c_content}}
                               ORDER BY first_key, c_datetime, c_author, c_content) AS comments
       FROM cmt GROUP BY feed, url)
SELECT p.feed, p.url, fk.first_key, p.last_key, p.title, p.datetime, p.content,
       coalesce(cl.comments, []) AS comments
FROM pick p JOIN fk ON p.feed = fk.feed AND p.url = fk.url
LEFT JOIN cl ON p.feed = cl.feed AND p.url = cl.url
"""


def current_posts(batches: DataFrame) -> DataFrame:
    """Per (feed, url) with a titled, non-null body: its last batch key and that day's greatest (content, title, datetime)."""
    return (
        batches.filter(F.col("title").isNotNull() & F.col("content").isNotNull())
        .groupBy("feed", "url")
        .agg(F.max(F.struct("batch_key", "content", "title", "datetime")).alias("_p"))
        .select("feed", "url", F.col("_p.batch_key").alias("last_key"), "_p.title", "_p.datetime", "_p.content")
    )


def thread_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per post: latest title and body plus all its distinct comments, in order.

    A post's comment list is built from distinct comments only (repeats over
    days collapse first), sorted inside the aggregate; it is one row by
    definition, so its size is that of the post's discussion.
    """
    latest = latest_batches(spark, data_dir)
    picked = current_posts(latest)
    first = latest.groupBy("feed", "url").agg(F.min("batch_key").alias("first_key"))
    cmts = distinct_comments(latest).groupBy("feed", "url").agg(
        F.sort_array(F.collect_list(F.struct("first_key", "c_datetime", "c_author", "c_content"))).alias("_c")
    )
    cmts = cmts.select(
        "feed",
        "url",
        F.transform(
            "_c", lambda c: F.struct(c["c_author"].alias("c_author"), c["c_datetime"].alias("c_datetime"), c["c_content"].alias("c_content"))
        ).alias("comments"),
    )
    empty = F.array().cast("array<struct<c_author:string,c_datetime:string,c_content:string>>")
    return (
        picked.join(first, ["feed", "url"])
        .join(cmts, ["feed", "url"], "left")
        .select("feed", "url", "first_key", "last_key", "title", "datetime", "content", F.coalesce("comments", empty).alias("comments"))
    )


AUTHOR_SESSIONS_SQL = f"""
WITH {LATEST_CTE}, {CMT_CTE},
t AS (SELECT feed, c_author, url, {_sql_wall_time('feed', 'c_datetime', 'c_datetime')} - INTERVAL 9 HOUR AS ts FROM cmt),
o AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
      FROM t WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY feed, c_author ORDER BY ts)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY feed, c_author ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT feed, c_author, timezone('UTC', min(ts)) AS "start", timezone('UTC', max(ts)) AS "end",
       count(*) AS comments, count(DISTINCT url) AS posts
FROM s GROUP BY feed, c_author, sid
"""

# Silence longer than this starts a new session.
SESSION_GAP_SECONDS = 30 * 60


def author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's comments grouped into sessions split by more than 30 minutes of silence.

    The gap rule only needs each author's distinct comment times, so the
    window runs over (feed, author, time) rows: at most one per minute, however
    many comments one busy author writes.  Sessions are then joined back to
    the comments to count them and their posts.
    """
    cmts = distinct_comments(latest_batches(spark, data_dir))
    timed = cmts.select("feed", "c_author", "url", parse_display_time("feed", "c_datetime", "c_datetime").alias("ts")).filter(
        F.col("ts").isNotNull()
    )
    times = timed.select("feed", "c_author", "ts").distinct()
    w = Window.partitionBy("feed", "c_author").orderBy("ts")
    gap = F.unix_seconds("ts") - F.unix_seconds(F.lag("ts").over(w))
    starts = times.withColumn("_new", F.when(gap.isNull() | (gap > SESSION_GAP_SECONDS), 1).otherwise(0))
    starts = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = timed.join(starts.select("feed", "c_author", "ts", "_sid"), ["feed", "c_author", "ts"])
    return sessions.groupBy("feed", "c_author", "_sid").agg(
        F.min("ts").alias("start"),
        F.max("ts").alias("end"),
        F.count(F.lit(1)).alias("comments"),
        F.countDistinct("url").alias("posts"),
    ).drop("_sid")


WEEKLY_ROLLUP_SQL = f"""
WITH {LATEST_CTE}, w AS (SELECT *, {_sql_week('batch_key')} AS week FROM latest)
SELECT feed, week, count(*) AS "rows", count(DISTINCT (feed, url)) AS posts,
       count(DISTINCT CASE WHEN c_author IS NOT NULL THEN (feed, c_author) END) AS authors
FROM w GROUP BY ROLLUP (feed, week)
"""


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows, posts and authors per feed, with per-feed subtotals and a grand total."""
    latest = latest_batches(spark, data_dir).withColumn("week", week_start(key_to_date("batch_key")))
    return latest.rollup("feed", "week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("feed", "url").alias("posts"),
        F.countDistinct("feed", "c_author").alias("authors"),
    )


POST_VERSIONS_SQL = f"""
WITH {LATEST_CTE},
v AS (SELECT feed, url, title, datetime, content, min(batch_key) AS valid_from
      FROM latest WHERE title IS NOT NULL AND content IS NOT NULL GROUP BY feed, url, title, datetime, content)
SELECT feed, url, title, datetime, content, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY feed, url ORDER BY valid_from, content, title, datetime NULLS FIRST)
"""


VERSION_KEY = ["feed", "url", "title", "datetime", "content"]


def post_versions(batches: DataFrame) -> DataFrame:
    """Distinct (title, datetime, content) versions of each post, the days that hold them and when they were current."""
    v = batches.filter(F.col("title").isNotNull() & F.col("content").isNotNull())
    return close_versions(v.groupBy(*VERSION_KEY).agg(F.collect_set("batch_key").alias("days")))


def close_versions(versions: DataFrame) -> DataFrame:
    """Set ``valid_from`` (the first of ``days``), ``valid_to`` (the next version's) and ``is_current`` per post."""
    w = Window.partitionBy("feed", "url").orderBy("valid_from", "content", "title", "datetime")
    nxt = F.lead("valid_from").over(w)
    dated = versions.withColumns({"days": F.array_sort("days"), "valid_from": F.array_min("days")})
    return dated.select(*VERSION_KEY, "valid_from", nxt.alias("valid_to"), nxt.isNull().alias("is_current"), "days")


def merge_post_versions(current: DataFrame, batches: DataFrame) -> DataFrame:
    """Merge new batch rows into a versions table keyed by (feed, url, valid_from).

    A day that comes again replaces what it held before: a version that no
    other day holds goes, and its neighbours close up.  New versions are
    inserted and the ones they replace are closed.  Merging the same batches
    again gives the same table.
    """
    # One row per feed, with at most one short key per calendar day.
    landed = batches.groupBy("feed").agg(F.collect_set("batch_key").alias("_landed"))
    kept = current.join(F.broadcast(landed), "feed", "left").withColumn(
        "days", F.when(F.col("_landed").isNull(), F.col("days")).otherwise(F.array_except("days", "_landed"))
    )
    both = kept.filter(F.size("days") > 0).select(*VERSION_KEY, "days").unionByName(post_versions(batches).select(*VERSION_KEY, "days"))
    return close_versions(both.groupBy(*VERSION_KEY).agg(F.array_distinct(F.flatten(F.collect_list("days"))).alias("days")))


POST_VERSIONS = (
    "feed string, url string, title string, datetime string, content string, valid_from string, valid_to string,"
    " is_current boolean, days array<string>"
)


def post_versions_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge every final batch into the post versions table stored at ``root`` (a new one by default); returns the versions."""
    table = SnapshotTable(spark, root or work_folder(spark, "post-versions"), POST_VERSIONS)
    return table.replace(merge_post_versions(table.read(), latest_batches(spark, data_dir))).drop("days")


COMMENT_UPSERT_SQL = f"""
WITH {LATEST_CTE},
d AS (SELECT feed, url, c_author, c_datetime, c_content, batch_key, count(*) AS n
      FROM latest WHERE {COMMENT_NOT_NULL_SQL} GROUP BY ALL)
SELECT feed, url, c_author, c_datetime, c_content, min(batch_key) AS first_seen, max(batch_key) AS last_seen,
       count(*) AS days_seen, max(n) AS copies
FROM d GROUP BY feed, url, c_author, c_datetime, c_content
"""


def comment_days(batches: DataFrame) -> DataFrame:
    """Per comment and batch day, the number of rows holding it."""
    return comment_rows(batches).groupBy(*COMMENT_KEY, "batch_key").agg(F.count(F.lit(1)).alias("copies"))


def summarize_comment_days(days: DataFrame) -> DataFrame:
    return days.groupBy(*COMMENT_KEY).agg(
        F.min("batch_key").alias("first_seen"),
        F.max("batch_key").alias("last_seen"),
        F.count(F.lit(1)).alias("days_seen"),
        F.max("copies").alias("copies"),
    )


def merge_comment_days(current_days: DataFrame, batches: DataFrame) -> DataFrame:
    """Upsert per-day comment counts: a day seen again replaces its counts, new days are added.

    The stored table is keyed by (comment, batch_key); merging the same
    batches again leaves it unchanged, and the one-row-per-comment view is
    ``summarize_comment_days`` of it.  A day that comes again without any
    complete comment loses its earlier rows.
    """
    days = batches.select("feed", "batch_key").distinct()
    return current_days.join(days, ["feed", "batch_key"], "left_anti").unionByName(comment_days(batches))


COMMENT_DAYS = "feed string, url string, c_author string, c_datetime string, c_content string, batch_key string, copies long"


def comment_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per distinct comment: first and last day seen, days seen and most copies in one day.

    Merges every final batch into the table of comments per day stored at ``root`` (a new one by default).
    """
    table = SnapshotTable(spark, root or work_folder(spark, "comment-days"), COMMENT_DAYS)
    return summarize_comment_days(table.replace(merge_comment_days(table.read(), latest_batches(spark, data_dir))))


# ---------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------

_HIST_CTE = "h AS (SELECT 'forum' AS feed, * FROM forum_history UNION ALL SELECT 'news' AS feed, * FROM news_history)"
_HIST_NOT_NULL = "dup_hash IS NOT NULL AND concatenated IS NOT NULL AND " + COMPLETE_SQL

WAREHOUSE_INTEGRITY_CHECK_SQL = f"""
WITH {_HIST_CTE},
f AS (SELECT *, {_HIST_NOT_NULL} AS whole FROM h),
rep AS (SELECT feed, count(*) AS repeated_hashes FROM (
          SELECT feed, dup_hash FROM h WHERE dup_hash IS NOT NULL GROUP BY feed, dup_hash HAVING count(*) > 1)
        GROUP BY feed),
agg AS (SELECT feed, count(*) AS "rows", count(DISTINCT dup_hash) AS distinct_hashes,
               count(*) FILTER (WHERE NOT whole) AS null_rows,
               count(*) FILTER (WHERE whole AND concatenated <> title || content || c_content) AS concat_mismatches,
               count(*) FILTER (WHERE whole AND dup_hash <> sha256(concatenated)) AS hash_mismatches
        FROM f GROUP BY feed),
feeds AS (SELECT * FROM (VALUES ('forum'), ('news')) t(feed))
SELECT feeds.feed, coalesce("rows", 0) AS "rows", coalesce(distinct_hashes, 0) AS distinct_hashes,
       coalesce(repeated_hashes, 0) AS repeated_hashes, coalesce(null_rows, 0) AS null_rows,
       coalesce(concat_mismatches, 0) AS concat_mismatches, coalesce(hash_mismatches, 0) AS hash_mismatches
FROM feeds LEFT JOIN agg USING (feed) LEFT JOIN rep USING (feed)
"""


def warehouse_integrity(hist: DataFrame) -> DataFrame:
    """Per feed of ``hist`` (feed + warehouse columns): rows breaking the load's own rules."""
    whole = F.lit(True)
    for c in ["dup_hash", "concatenated", *CONTENT_COLUMNS]:
        whole = whole & F.col(c).isNotNull()
    agg = hist.withColumn("_whole", whole).groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("dup_hash").alias("distinct_hashes"),
        F.count_if(~F.col("_whole")).alias("null_rows"),
        F.count_if(F.col("_whole") & (F.col("concatenated") != F.concat("title", "content", "c_content"))).alias(
            "concat_mismatches"
        ),
        F.count_if(F.col("_whole") & (F.col("dup_hash") != dup_hash("concatenated"))).alias("hash_mismatches"),
    )
    rep = (
        hist.filter(F.col("dup_hash").isNotNull())
        .groupBy("feed", "dup_hash")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .groupBy("feed")
        .agg(F.count(F.lit(1)).alias("repeated_hashes"))
    )
    feeds = hist.sparkSession.createDataFrame([("forum",), ("news",)], "feed string")
    cols = ["rows", "distinct_hashes", "repeated_hashes", "null_rows", "concat_mismatches", "hash_mismatches"]
    out = feeds.join(agg, "feed", "left").join(rep, "feed", "left")
    return out.select("feed", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def warehouse_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both warehouse tables for nulls, wrong concatenation and wrong hashes."""
    return warehouse_integrity(both_histories(spark, data_dir))


IN_BATCH_DUPLICATES_SQL = f"""
WITH {LATEST_CTE},
k AS (SELECT *, sha256(title || content || c_content) AS dup_hash FROM latest WHERE {COMPLETE_SQL})
SELECT feed, batch_key, dup_hash, count(*) AS copies,
       count(*) - count(DISTINCT (title, url, datetime, content, c_author, c_datetime, c_content)) AS identical_copies,
       count(DISTINCT c_author) AS authors, count(DISTINCT url) AS urls
FROM k GROUP BY feed, batch_key, dup_hash HAVING count(*) >= 2
"""


def in_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content hashes held by two or more rows of one final batch (the load appends every copy)."""
    keyed = keyed_batch(latest_batches(spark, data_dir)).withColumn("_row", row_digest(*CONTENT_COLUMNS))
    g = keyed.groupBy("feed", "batch_key", "dup_hash").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("_row").alias("_distinct"),
        F.countDistinct("c_author").alias("authors"),
        F.countDistinct("url").alias("urls"),
    )
    return g.filter(F.col("copies") >= 2).select(
        "feed", "batch_key", "dup_hash", "copies", (F.col("copies") - F.col("_distinct")).alias("identical_copies"), "authors", "urls"
    )


SHARED_KEY_COLLISIONS_SQL = f"""
WITH {_HIST_CTE},
g AS (SELECT feed, dup_hash, count(*) AS "rows",
             count(DISTINCT CASE WHEN url IS NOT NULL AND datetime IS NOT NULL AND c_author IS NOT NULL AND c_datetime IS NOT NULL
                                 THEN (url, datetime, c_author, c_datetime) END) AS variants,
             count(DISTINCT c_author) AS authors, count(DISTINCT url) AS urls
      FROM h GROUP BY feed, dup_hash)
SELECT * FROM g WHERE variants >= 2
"""


def shared_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse hashes shared by rows that differ outside the key (URL, dates, author)."""
    hist = both_histories(spark, data_dir)
    g = hist.groupBy("feed", "dup_hash").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("url", "datetime", "c_author", "c_datetime").alias("variants"),
        F.countDistinct("c_author").alias("authors"),
        F.countDistinct("url").alias("urls"),
    )
    return g.filter(F.col("variants") >= 2)


NULL_PROFILE_SQL = f"""
WITH {LATEST_CTE}
SELECT feed, batch_key, count(*) AS "rows",
       {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS null_{c}" for c in CONTENT_COLUMNS)},
       count(*) FILTER (WHERE content = '') AS empty_content,
       count(*) FILTER (WHERE c_content = '') AS empty_c_content,
       count(*) FILTER (WHERE NOT ({COMPLETE_SQL})) AS incomplete
FROM latest GROUP BY feed, batch_key
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day of the final batch: nulls per column, empty bodies and comments, incomplete rows."""
    latest = latest_batches(spark, data_dir)
    return latest.groupBy("feed", "batch_key").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in CONTENT_COLUMNS],
        F.count_if(F.col("content") == "").alias("empty_content"),
        F.count_if(F.col("c_content") == "").alias("empty_c_content"),
        F.count_if(is_incomplete()).alias("incomplete"),
    )


REPEAT_LISTING_INFLATION_SQL = f"""
WITH {LATEST_CTE},
g AS (SELECT feed, batch_key, url, title, datetime, content, c_author, c_datetime, c_content, count(*) AS n
      FROM latest GROUP BY ALL)
SELECT feed, batch_key, url, CAST(sum(n) AS BIGINT) AS "rows", count(*) AS distinct_rows, max(n) AS max_copies
FROM g GROUP BY feed, batch_key, url HAVING max(n) > 1
"""


def repeat_listing_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of a final batch with rows repeated because the post was listed more than once."""
    latest = latest_batches(spark, data_dir)
    copies = latest.groupBy("feed", "batch_key", "url", row_digest(*CONTENT_COLUMNS).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    per_url = copies.groupBy("feed", "batch_key", "url").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.max("_n").alias("max_copies")
    )
    return per_url.filter(F.col("max_copies") > 1)


RERUN_DIFF_SQL = """
WITH l AS (SELECT feed, batch_key, landed_at, count(*) AS n FROM daily_batches GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY feed, batch_key ORDER BY landed_at DESC) AS rk FROM l),
pair AS (SELECT a.feed, a.batch_key, b.landed_at AS prev_at, a.landed_at AS last_at, b.n AS prev_rows, a.n AS last_rows
         FROM r a JOIN r b ON a.feed = b.feed AND a.batch_key = b.batch_key AND a.rk = 1 AND b.rk = 2),
c AS (SELECT d.feed, d.batch_key, title, url, datetime, content, c_author, c_datetime, c_content,
             count(*) FILTER (WHERE d.landed_at = p.last_at) AS nl,
             count(*) FILTER (WHERE d.landed_at = p.prev_at) AS np
      FROM daily_batches d JOIN pair p ON d.feed = p.feed AND d.batch_key = p.batch_key
      WHERE d.landed_at = p.last_at OR d.landed_at = p.prev_at GROUP BY ALL)
SELECT p.feed, p.batch_key, p.prev_at AS previous_landed_at, p.last_at AS last_landed_at,
       p.prev_rows AS previous_rows, p.last_rows,
       CAST(sum(greatest(nl - np, 0)) AS BIGINT) AS added, CAST(sum(greatest(np - nl, 0)) AS BIGINT) AS removed
FROM pair p JOIN c ON p.feed = c.feed AND p.batch_key = c.batch_key
GROUP BY p.feed, p.batch_key, p.prev_at, p.last_at, p.prev_rows, p.last_rows
"""


def rerun_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For days landed again: rows the last landing added and removed versus the one it replaced."""
    b = daily_batches(spark, data_dir)
    landings = b.groupBy("feed", "batch_key", "landed_at").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feed", "batch_key").orderBy(F.desc("landed_at"))
    ranked = landings.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= 2)
    last = ranked.filter(F.col("_rk") == 1).select("feed", "batch_key", F.col("landed_at").alias("last_landed_at"), F.col("n").alias("last_rows"))
    prev = ranked.filter(F.col("_rk") == 2).select(
        "feed", "batch_key", F.col("landed_at").alias("previous_landed_at"), F.col("n").alias("previous_rows")
    )
    pairs = prev.join(last, ["feed", "batch_key"])
    rows = b.join(pairs.select("feed", "batch_key", "last_landed_at", "previous_landed_at"), ["feed", "batch_key"])
    rows = rows.filter((F.col("landed_at") == F.col("last_landed_at")) | (F.col("landed_at") == F.col("previous_landed_at")))
    counted = rows.groupBy("feed", "batch_key", row_digest(*CONTENT_COLUMNS).alias("_row")).agg(
        F.count_if(F.col("landed_at") == F.col("last_landed_at")).alias("_nl"),
        F.count_if(F.col("landed_at") == F.col("previous_landed_at")).alias("_np"),
    )
    diff = counted.groupBy("feed", "batch_key").agg(
        F.sum(F.greatest(F.col("_nl") - F.col("_np"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("_np") - F.col("_nl"), F.lit(0))).alias("removed"),
    )
    return pairs.join(diff, ["feed", "batch_key"]).select(
        "feed", "batch_key", "previous_landed_at", "last_landed_at", "previous_rows", "last_rows", "added", "removed"
    )


EDITED_POSTS_SQL = f"""
WITH {LATEST_CTE},
r AS (SELECT * FROM latest WHERE title IS NOT NULL AND content IS NOT NULL),
u AS (SELECT feed, url, count(DISTINCT (title, content)) AS versions, min(batch_key) AS first_key, max(batch_key) AS last_key
      FROM r GROUP BY feed, url HAVING count(DISTINCT (title, content)) >= 2),
pf AS (SELECT feed, url, title, content, min(batch_key) AS k FROM r GROUP BY ALL)
SELECT u.feed, u.url, u.versions, u.first_key, u.last_key,
       coalesce(list_sort(list_distinct(list(pf.k) FILTER (WHERE pf.k <> u.first_key))), []) AS changed_on
FROM u JOIN pf ON u.feed = pf.feed AND u.url = pf.url
GROUP BY u.feed, u.url, u.versions, u.first_key, u.last_key
"""


def edited_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose title or body changed between batch days, with the days a new version appeared."""
    r = latest_batches(spark, data_dir).filter(F.col("title").isNotNull() & F.col("content").isNotNull())
    pairs = r.groupBy("feed", "url", row_digest("title", "content").alias("_version")).agg(F.min("batch_key").alias("_k"))
    span = r.groupBy("feed", "url").agg(F.min("batch_key").alias("first_key"), F.max("batch_key").alias("last_key"))
    per = pairs.join(span, ["feed", "url"]).groupBy("feed", "url", "first_key", "last_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.array_sort(F.collect_set(F.when(F.col("_k") != F.col("first_key"), F.col("_k")))).alias("changed_on"),
    )
    return per.filter(F.col("versions") >= 2).select("feed", "url", "versions", "first_key", "last_key", "changed_on")


LATE_COMMENTS_SQL = f"""
WITH {LATEST_CTE}, {CMT_CTE},
pf AS (SELECT feed, url, min(first_key) AS pk FROM cmt GROUP BY feed, url)
SELECT c.feed, c.first_key AS batch_key, count(*) AS new_comments, count(*) FILTER (WHERE pf.pk < c.first_key) AS late_comments
FROM cmt c JOIN pf ON c.feed = pf.feed AND c.url = pf.url GROUP BY c.feed, c.first_key
"""


def late_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day: comments first seen that day, and those on posts first seen earlier."""
    cmts = distinct_comments(latest_batches(spark, data_dir))
    post_first = cmts.groupBy("feed", "url").agg(F.min("first_key").alias("_pk"))
    return (
        cmts.join(post_first, ["feed", "url"])
        .groupBy("feed", F.col("first_key").alias("batch_key"))
        .agg(F.count(F.lit(1)).alias("new_comments"), F.count_if(F.col("_pk") < F.col("first_key")).alias("late_comments"))
    )


UNICODE_FORM_VARIANTS_SQL = f"""
WITH {LATEST_CTE},
k AS (SELECT feed, sha256(title || content || c_content) AS dup_hash, title || content || c_content AS concatenated
      FROM latest WHERE {COMPLETE_SQL}),
v AS (SELECT feed, dup_hash, any_value(concatenated) AS c, count(*) AS "rows" FROM k GROUP BY feed, dup_hash),
x AS (SELECT feed, dup_hash, sha256(nfc_normalize(c)) AS nfc_hash, "rows" FROM v WHERE nfc_normalize(c) <> c),
hist AS (SELECT 'forum' AS feed, dup_hash FROM forum_history UNION ALL SELECT 'news', dup_hash FROM news_history)
SELECT feed, dup_hash, nfc_hash, "rows",
       EXISTS (SELECT 1 FROM hist h WHERE h.feed = x.feed AND h.dup_hash = x.nfc_hash) AS nfc_in_history,
       EXISTS (SELECT 1 FROM k WHERE k.feed = x.feed AND k.dup_hash = x.nfc_hash) AS nfc_in_batches
FROM x
"""


def unicode_form_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-batch hashes of text not in composed (NFC) form, and whether the NFC hash is known.

    Normalization runs once per distinct (feed, hash), not per row; the two
    lookups are left joins against distinct hash sets.
    """
    keyed = keyed_batch(latest_batches(spark, data_dir))
    per_hash = keyed.groupBy("feed", "dup_hash").agg(F.count(F.lit(1)).alias("rows"), F.first("concatenated").alias("_c"))
    with_nfc = per_hash.withColumn("_n", nfc("_c")).filter(F.col("_n") != F.col("_c"))
    variants = with_nfc.select("feed", "dup_hash", dup_hash("_n").alias("nfc_hash"), "rows")
    hist = both_histories(spark, data_dir).select("feed", F.col("dup_hash").alias("nfc_hash")).distinct()
    batch_hashes = keyed.select("feed", F.col("dup_hash").alias("nfc_hash")).distinct()
    out = variants.join(hist.withColumn("nfc_in_history", F.lit(True)), ["feed", "nfc_hash"], "left").join(
        batch_hashes.withColumn("nfc_in_batches", F.lit(True)), ["feed", "nfc_hash"], "left"
    )
    return out.select(
        "feed",
        "dup_hash",
        "nfc_hash",
        "rows",
        F.coalesce("nfc_in_history", F.lit(False)).alias("nfc_in_history"),
        F.coalesce("nfc_in_batches", F.lit(False)).alias("nfc_in_batches"),
    )


REPEATED_COMMENT_AUTHORS_SQL = f"""
WITH {LATEST_CTE},
n AS (SELECT feed, c_author, url, batch_key, {_sql_normalized('c_content')} AS text
      FROM latest WHERE c_author IS NOT NULL AND url IS NOT NULL AND c_content IS NOT NULL)
SELECT feed, c_author, text, count(DISTINCT url) AS urls, count(*) AS "rows",
       min(batch_key) AS first_key, max(batch_key) AS last_key
FROM n WHERE text <> '' GROUP BY feed, c_author, text HAVING count(DISTINCT url) >= 3
"""


def repeated_comment_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors posting the same (normalized) comment text on three or more posts."""
    rows = latest_batches(spark, data_dir).filter(
        F.col("c_author").isNotNull() & F.col("url").isNotNull() & F.col("c_content").isNotNull()
    )
    norm = rows.select("feed", "c_author", "url", "batch_key", normalized_comment("c_content").alias("text")).filter(
        F.col("text") != ""
    )
    g = norm.groupBy("feed", "c_author", "text").agg(
        F.countDistinct("url").alias("urls"),
        F.count(F.lit(1)).alias("rows"),
        F.min("batch_key").alias("first_key"),
        F.max("batch_key").alias("last_key"),
    )
    return g.filter(F.col("urls") >= 3)


CROSS_FEED_COMMENTS_SQL = f"""
WITH {LATEST_CTE},
n AS (SELECT feed, c_author, {_sql_normalized('c_content')} AS text FROM latest WHERE c_content IS NOT NULL)
SELECT text, count(*) FILTER (WHERE feed = 'forum') AS forum_rows, count(*) FILTER (WHERE feed = 'news') AS news_rows,
       count(DISTINCT c_author) AS authors
FROM n WHERE length(text) >= 10 GROUP BY text
HAVING count(*) FILTER (WHERE feed = 'forum') > 0 AND count(*) FILTER (WHERE feed = 'news') > 0
"""


def cross_feed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized comment texts of at least ten characters found in both feeds."""
    rows = latest_batches(spark, data_dir).filter(F.col("c_content").isNotNull())
    norm = rows.select("feed", "c_author", normalized_comment("c_content").alias("text")).filter(code_points("text") >= 10)
    g = norm.groupBy("text").agg(
        F.count_if(F.col("feed") == "forum").alias("forum_rows"),
        F.count_if(F.col("feed") == "news").alias("news_rows"),
        F.countDistinct("c_author").alias("authors"),
    )
    return g.filter((F.col("forum_rows") > 0) & (F.col("news_rows") > 0))


HOT_KEY_PROFILE_SQL = """
WITH u AS (SELECT feed, url, count(*) AS "rows", count(DISTINCT batch_key) AS days FROM daily_batches GROUP BY feed, url),
t AS (SELECT feed, count(*) AS total FROM daily_batches GROUP BY feed)
SELECT feed, CAST(rank AS INTEGER) AS rank, url, "rows", "rows" / total AS share, days FROM (
  SELECT u.*, total, row_number() OVER (PARTITION BY u.feed ORDER BY "rows" DESC, url) AS rank
  FROM u JOIN t ON u.feed = t.feed) WHERE rank <= 10
"""


def hot_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, the ten posts with the most rows over every landing and their share of all rows."""
    b = daily_batches(spark, data_dir)
    per_url = b.groupBy("feed", "url").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("batch_key").alias("days"))
    totals = b.groupBy("feed").agg(F.count(F.lit(1)).alias("_total"))
    top = top_n(per_url, ["feed"], [F.desc("rows"), F.asc("url")], 10)
    return top.join(totals, "feed").select(
        "feed", "rank", "url", "rows", (F.col("rows") / F.col("_total")).alias("share"), "days"
    )


THREAD_GROWTH_SQL = f"""
WITH {LATEST_CTE}, {CMT_CTE},
ud AS (SELECT DISTINCT feed, url, batch_key FROM latest),
nc AS (SELECT feed, url, first_key AS batch_key, count(*) AS n FROM cmt GROUP BY ALL),
j AS (SELECT ud.feed, ud.url, ud.batch_key, coalesce(nc.n, 0) AS new_comments
      FROM ud LEFT JOIN nc ON ud.feed = nc.feed AND ud.url IS NOT DISTINCT FROM nc.url AND ud.batch_key = nc.batch_key)
SELECT feed, url, batch_key, CAST(row_number() OVER w AS INTEGER) AS day_number, new_comments,
       CAST(sum(new_comments) OVER (PARTITION BY feed, url ORDER BY batch_key ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_comments
FROM j WINDOW w AS (PARTITION BY feed, url ORDER BY batch_key)
"""


def thread_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post and batch day: new and cumulative distinct comments, and the post's day number."""
    latest = latest_batches(spark, data_dir)
    days = latest.select("feed", "url", "batch_key").distinct()
    new = distinct_comments(latest).groupBy("feed", "url", F.col("first_key").alias("batch_key")).agg(
        F.count(F.lit(1)).alias("new_comments")
    )
    joined = days.join(new, ["feed", "url", "batch_key"], "left").withColumn(
        "new_comments", F.coalesce("new_comments", F.lit(0)).cast("long")
    )
    w = Window.partitionBy("feed", "url").orderBy("batch_key")
    return joined.select(
        "feed",
        "url",
        "batch_key",
        F.row_number().over(w).alias("day_number"),
        "new_comments",
        F.sum("new_comments").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("total_comments"),
    )


AUTHOR_COHORT_RETENTION_SQL = f"""
WITH {LATEST_CTE}, {CMT_CTE},
aw AS (SELECT DISTINCT feed, c_author, {_sql_week('first_key')} AS wk FROM cmt),
co AS (SELECT feed, c_author, min(wk) AS cohort FROM aw GROUP BY feed, c_author),
lastw AS (SELECT feed, max(wk) AS lw FROM aw GROUP BY feed),
sizes AS (SELECT feed, cohort, count(*) AS size FROM co GROUP BY feed, cohort),
grid AS (SELECT s.feed, s.cohort, unnest(range(0, date_diff('day', s.cohort, l.lw) // 7 + 1)) AS wa, s.size
         FROM sizes s JOIN lastw l ON s.feed = l.feed),
act AS (SELECT co.feed, co.cohort, date_diff('day', co.cohort, aw.wk) // 7 AS wa, count(DISTINCT aw.c_author) AS active
        FROM co JOIN aw ON co.feed = aw.feed AND co.c_author = aw.c_author GROUP BY ALL)
SELECT g.feed, g.cohort AS cohort_week, CAST(g.wa AS INTEGER) AS weeks_after, g.size AS cohort_size,
       coalesce(a.active, 0) AS active, coalesce(a.active, 0) / g.size AS share
FROM grid g LEFT JOIN act a ON g.feed = a.feed AND g.cohort = a.cohort AND g.wa = a.wa
"""


def author_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts of new comment authors and the share still commenting n weeks later."""
    cmts = distinct_comments(latest_batches(spark, data_dir))
    aw = cmts.select("feed", "c_author", week_start(key_to_date("first_key")).alias("wk")).distinct()
    cohorts = aw.groupBy("feed", "c_author").agg(F.min("wk").alias("cohort_week"))
    last_week = aw.groupBy("feed").agg(F.max("wk").alias("_lw"))
    sizes = cohorts.groupBy("feed", "cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.join(last_week, "feed").select(
        "feed",
        "cohort_week",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.floor(F.datediff("_lw", "cohort_week") / 7).cast("int"))).alias("weeks_after"),
    )
    active = (
        aw.join(cohorts, ["feed", "c_author"])
        .withColumn("weeks_after", F.floor(F.datediff("wk", "cohort_week") / 7).cast("int"))
        .groupBy("feed", "cohort_week", "weeks_after")
        .agg(F.countDistinct("c_author").alias("active"))
    )
    out = grid.join(active, ["feed", "cohort_week", "weeks_after"], "left").withColumn(
        "active", F.coalesce("active", F.lit(0)).cast("long")
    )
    return out.select(
        "feed", "cohort_week", "weeks_after", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("share")
    )


# ---------------------------------------------------------------------------
# Cross-feed and growth views
# ---------------------------------------------------------------------------

AUTHOR_FEED_OVERLAP_SQL = f"""
WITH {LATEST_CTE}, {CMT_CTE},
a AS (SELECT c_author, count(*) FILTER (WHERE feed = 'forum') AS forum_comments,
             count(*) FILTER (WHERE feed = 'news') AS news_comments,
             min(first_key) FILTER (WHERE feed = 'forum') AS first_forum_key,
             min(first_key) FILTER (WHERE feed = 'news') AS first_news_key
      FROM cmt GROUP BY c_author)
SELECT * FROM a WHERE forum_comments > 0 AND news_comments > 0
"""


def author_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors (names compared byte for byte) with comments in both feeds: counts and first day per feed."""
    cmts = distinct_comments(latest_batches(spark, data_dir))
    forum, news = F.col("feed") == "forum", F.col("feed") == "news"
    g = cmts.groupBy("c_author").agg(
        F.count_if(forum).alias("forum_comments"),
        F.count_if(news).alias("news_comments"),
        F.min(F.when(forum, F.col("first_key"))).alias("first_forum_key"),
        F.min(F.when(news, F.col("first_key"))).alias("first_news_key"),
    )
    return g.filter((F.col("forum_comments") > 0) & (F.col("news_comments") > 0))


DAILY_NEW_POSTS_SQL = f"""
WITH {LATEST_CTE}, {CMT_CTE},
pf AS (SELECT feed, url, min(batch_key) AS first_key FROM latest GROUP BY feed, url),
fc AS (SELECT c.feed, c.url, count(*) AS n FROM cmt c JOIN pf ON c.feed = pf.feed AND c.url = pf.url
       WHERE c.first_key = pf.first_key GROUP BY c.feed, c.url)
SELECT pf.feed, pf.first_key AS batch_key, count(*) AS new_posts, CAST(coalesce(sum(fc.n), 0) AS BIGINT) AS first_day_comments
FROM pf LEFT JOIN fc ON pf.feed = fc.feed AND pf.url = fc.url
GROUP BY pf.feed, pf.first_key
"""


def daily_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day: posts first seen that day and the distinct comments they had on it."""
    latest = latest_batches(spark, data_dir)
    first = latest.groupBy("feed", "url").agg(F.min("batch_key").alias("first_key"))
    cmts = distinct_comments(latest)
    on_first = cmts.join(first, ["feed", "url", "first_key"]).groupBy("feed", "url").agg(F.count(F.lit(1)).alias("_n"))
    joined = first.join(on_first, ["feed", "url"], "left")
    return joined.groupBy("feed", F.col("first_key").alias("batch_key")).agg(
        F.count(F.lit(1)).alias("new_posts"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("first_day_comments")
    )


WEEKLY_POST_DIGEST_SQL = f"""
WITH {LATEST_CTE}, {CMT_CTE},
pf AS (SELECT feed, url, min(batch_key) AS first_key FROM latest GROUP BY feed, url),
cur AS (SELECT feed, url, title FROM (
          SELECT *, row_number() OVER (PARTITION BY feed, url
                                       ORDER BY batch_key DESC, content DESC, title DESC, datetime DESC NULLS LAST) AS rk
          FROM latest WHERE title IS NOT NULL AND content IS NOT NULL) WHERE rk = 1),
cc AS (SELECT feed, url, count(*) AS n FROM cmt GROUP BY feed, url),
ac AS (SELECT feed, url, c_author, count(*) AS n FROM cmt GROUP BY feed, url, c_author),
top AS (SELECT feed, url, c_author, n FROM (
          SELECT *, row_number() OVER (PARTITION BY feed, url ORDER BY n DESC, c_author) AS rk FROM ac) WHERE rk = 1)
SELECT pf.feed, {_sql_week('pf.first_key')} AS week, pf.url, cur.title, coalesce(cc.n, 0) AS comments,
       top.c_author AS top_commenter, top.n AS top_commenter_comments
FROM pf
LEFT JOIN cur ON pf.feed = cur.feed AND pf.url = cur.url
LEFT JOIN cc ON pf.feed = cc.feed AND pf.url = cc.url
LEFT JOIN top ON pf.feed = top.feed AND pf.url = top.url
"""


def weekly_post_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts by the week they were first seen: current title, distinct comments and the top commenter.

    The top commenter is the author with the most distinct comments on the
    post (ties by name in binary order); the per-post ranking keeps one row
    per post before any shuffle, however many authors a busy thread has.
    """
    latest = latest_batches(spark, data_dir)
    first = latest.groupBy("feed", "url").agg(F.min("batch_key").alias("first_key"))
    titles = current_posts(latest).select("feed", "url", "title")
    cmts = distinct_comments(latest)
    counts = cmts.groupBy("feed", "url").agg(F.count(F.lit(1)).alias("comments"))
    per_author = cmts.groupBy("feed", "url", "c_author").agg(F.count(F.lit(1)).alias("_n"))
    top = top_n(per_author, ["feed", "url"], [F.desc("_n"), F.asc("c_author")], 1).select(
        "feed", "url", F.col("c_author").alias("top_commenter"), F.col("_n").alias("top_commenter_comments")
    )
    out = first.join(titles, ["feed", "url"], "left").join(counts, ["feed", "url"], "left").join(top, ["feed", "url"], "left")
    return out.select(
        "feed",
        week_start(key_to_date("first_key")).alias("week"),
        "url",
        "title",
        F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
        "top_commenter",
        "top_commenter_comments",
    )
