import datetime as dt
import os
import tempfile

from quarry.plans.posts import POST_COLUMNS
from quarry.streaming import posts as S

SCHEMA = (
    "id bigint, created_at timestamp, screen_name string, text string, lang string, source string, "
    "is_retweet boolean, retweet_count int, favorite_count int, in_reply_to_screen_name string, collected_at timestamp"
)


def _row(i, created_day, batch_hour, text, retweets=0):
    # Post rows made up for the test: ids, authors and texts are invented.
    return (
        i, dt.datetime(2026, 1, created_day, 1), f"user{(i or 0) % 3}", text, "en", "web", False, retweets, 0, None,
        dt.datetime(2026, 1, 10, batch_hour),
    )


def test_collect_and_count_survive_restarts_and_replays(spark):
    base = tempfile.mkdtemp(prefix="quarry-stream-")
    src = os.path.join(base, "source")
    first = [_row(1, 1, 0, "#a #A"), _row(2, 2, 0, "#b"), _row(2, 2, 0, "#b")]
    second = [_row(2, 2, 6, "#b", retweets=5), _row(3, 1, 6, "late #a"), _row(None, 1, 6, "#z")]
    spark.createDataFrame(first, SCHEMA).write.mode("append").parquet(src)
    out = S.collect_incrementally(spark, src, f"{base}/archive", f"{base}/ck", spark.createDataFrame([], SCHEMA).schema)
    assert sorted(r["id"] for r in out.collect()) == [1, 2]
    spark.createDataFrame(second, SCHEMA).write.mode("append").parquet(src)
    for _ in range(2):
        out = S.collect_incrementally(spark, src, f"{base}/archive", f"{base}/ck", spark.createDataFrame([], SCHEMA).schema)
        rows = {r["id"]: r for r in out.collect()}
        assert sorted(rows) == [1, 2, 3]
        assert rows[2]["retweet_count"] == 0
    schema = spark.createDataFrame([], SCHEMA).schema
    counts = S.hashtag_counts_stream(spark, src, f"{base}/counts", f"{base}/ck2", schema)
    got = {(r["day"].day, r["hashtag"]): r["posts"] for r in counts.collect()}
    assert got == {(1, "#a"): 2, (2, "#b"): 1}
    counts = S.hashtag_counts_stream(spark, src, f"{base}/counts", f"{base}/ck2", schema)
    assert {(r["day"].day, r["hashtag"]): r["posts"] for r in counts.collect()} == got
    assert set(POST_COLUMNS) >= set(S.ARCHIVE_COLUMNS)


def test_trend_windows_take_late_posts_and_survive_restarts(spark, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    folder = [str(tmp_path / name) for name in ("source", "counts", "checkpoint")]
    batches = [
        [_row(1, 1, 0, "#a #A #b"), _row(1, 3, 1, "#changed later"), _row(2, 2, 0, None)],
        [_row(1, 1, 6, "#z"), _row(3, 1, 6, "late #a"), _row(None, 1, 6, "#z"), _row(4, 2, 6, "#a")],
    ]
    want = {}
    for batch, new in zip(batches, [[(1, "#a"), (1, "#b")], [(1, "#a"), (2, "#a")]]):
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(folder[0])
        for day, tag in new:
            for hour in range(6):
                start = dt.datetime(2026, 1, day, 1) - dt.timedelta(hours=hour)
                want[start, tag] = want.get((start, tag), 0) + 1
        for _ in range(2):  # the second run finds nothing new
            rows = S.hashtag_trend_windows(spark, *folder, schema, max_files_per_trigger=1).collect()
            assert {(r["window_start"], r["hashtag"]): r["posts"] for r in rows} == want


def test_current_counts_follow_late_rows_and_survive_restarts(spark, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    folder = [str(tmp_path / name) for name in ("source", "updates", "checkpoint")]
    batches = [
        [_row(1, 1, 6, "x", retweets=5), _row(1, 1, 6, "x", retweets=5), _row(2, 2, 6, None, retweets=1)],
        [_row(1, 1, 12, "x", retweets=3), _row(None, 1, 12, "x")],
        [_row(1, 1, 0, "x", retweets=4), _row(3, 1, 0, "x", retweets=7)],  # collected before all others, but read last
    ]
    wants = [{1: (6, 6, 5, 0), 2: (6, 6, 1, 0)}, {1: (6, 12, 3, -2), 2: (6, 6, 1, 0)}, {1: (0, 12, 3, -1), 2: (6, 6, 1, 0), 3: (0, 0, 7, 0)}]
    for batch, want in zip(batches, wants):
        spark.createDataFrame(batch, SCHEMA).write.mode("append").parquet(folder[0])
        for _ in range(2):  # the second run finds nothing new
            current = S.current_counts(spark, *folder, schema, max_files_per_trigger=1)
            assert current.columns == ["id", "screen_name", "first_seen", "last_seen", "retweet_count", "favorite_count", "retweet_growth"]
            rows = current.collect()
            assert len(rows) == len(want)
            assert {r["id"]: (r["first_seen"].hour, r["last_seen"].hour, r["retweet_count"], r["retweet_growth"]) for r in rows} == want
