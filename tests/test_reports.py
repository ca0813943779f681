"""Reports over final batches and warehouse tables agree with their check SQL."""

from __future__ import annotations

import pytest

from ledgerline.plans import reports as r
from tests.oracle import assert_same, duck

CASES = {
    "daily_feed_volume": (r.daily_feed_volume, r.DAILY_FEED_VOLUME_SQL),
    "top_threads_daily": (r.top_threads_daily, r.TOP_THREADS_DAILY_SQL),
    "top_commenters": (r.top_commenters, r.TOP_COMMENTERS_SQL),
    "author_activity_daily": (r.author_activity_daily, r.AUTHOR_ACTIVITY_DAILY_SQL),
    "comment_length_quantiles": (r.comment_length_quantiles, r.COMMENT_LENGTH_QUANTILES_SQL),
    "weekly_term_frequency": (r.weekly_term_frequency, r.WEEKLY_TERM_FREQUENCY_SQL),
    "display_time_parse": (r.display_time_parse, r.DISPLAY_TIME_PARSE_SQL),
    "hourly_comment_activity": (r.hourly_comment_activity, r.HOURLY_COMMENT_ACTIVITY_SQL),
    "first_response_time": (r.first_response_time, r.FIRST_RESPONSE_TIME_SQL),
    "thread_documents": (r.thread_documents, r.THREAD_DOCUMENTS_SQL),
    "author_sessions": (r.author_sessions, r.AUTHOR_SESSIONS_SQL),
    "weekly_rollup": (r.weekly_rollup, r.WEEKLY_ROLLUP_SQL),
    "post_versions_merge": (r.post_versions_merge, r.POST_VERSIONS_SQL),
    "comment_upsert": (r.comment_upsert, r.COMMENT_UPSERT_SQL),
    "warehouse_integrity_check": (r.warehouse_integrity_check, r.WAREHOUSE_INTEGRITY_CHECK_SQL),
    "in_batch_duplicates": (r.in_batch_duplicates, r.IN_BATCH_DUPLICATES_SQL),
    "shared_key_collisions": (r.shared_key_collisions, r.SHARED_KEY_COLLISIONS_SQL),
    "null_profile": (r.null_profile, r.NULL_PROFILE_SQL),
    "repeat_listing_inflation": (r.repeat_listing_inflation, r.REPEAT_LISTING_INFLATION_SQL),
    "rerun_diff": (r.rerun_diff, r.RERUN_DIFF_SQL),
    "edited_posts": (r.edited_posts, r.EDITED_POSTS_SQL),
    "late_comments": (r.late_comments, r.LATE_COMMENTS_SQL),
    "unicode_form_variants": (r.unicode_form_variants, r.UNICODE_FORM_VARIANTS_SQL),
    "repeated_comment_authors": (r.repeated_comment_authors, r.REPEATED_COMMENT_AUTHORS_SQL),
    "cross_feed_comments": (r.cross_feed_comments, r.CROSS_FEED_COMMENTS_SQL),
    "hot_key_profile": (r.hot_key_profile, r.HOT_KEY_PROFILE_SQL),
    "thread_growth": (r.thread_growth, r.THREAD_GROWTH_SQL),
    "author_cohort_retention": (r.author_cohort_retention, r.AUTHOR_COHORT_RETENTION_SQL),
    "author_feed_overlap": (r.author_feed_overlap, r.AUTHOR_FEED_OVERLAP_SQL),
    "daily_new_posts": (r.daily_new_posts, r.DAILY_NEW_POSTS_SQL),
    "weekly_post_digest": (r.weekly_post_digest, r.WEEKLY_POST_DIGEST_SQL),
}


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_root, sub, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{sub}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)
