"""Tests that streaming jobs match their batch equivalents across micro-batches, restarts and replays."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matinee.config import RecommenderConfig
from matinee.operators.scoring import Scorer
from matinee.plans import deployed, streams, streams_sql
from matinee.sources.published import read_published
from matinee.sources.tables import stream_table, table_path
from matinee.streaming import monitoring, ratings, serving
from tests import samples
from tests.compare import assert_same_table, connect, rows


def append_source_file(rows_to_add: pa.Table, data_dir: Path, name: str) -> Path:
    """Atomically add a Parquet file to a table, so the stream never sees a partial write."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(exist_ok=True)
    pq.write_table(rows_to_add, table_dir / "_arriving")
    return (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def run_with_crash_recovery(
    spark, source_dir: str, name: str, start_query, tmp_path: Path, redeliver: bool
) -> str:
    """Stream a table in shuffled parts, deleting a completed batch's commit file to force a replay on restart.

    The last part arrives with a backdated modification time.
    """
    source_table = pq.read_table(table_path(source_dir, name))
    parts = [
        source_table.take(part)
        for part in np.array_split(
            np.random.default_rng(0).permutation(len(source_table)), 3
        )
    ]
    if redeliver:
        parts[2] = pa.concat_tables([parts[2], parts[0][:50]])
    output = tmp_path / "output"

    def process_available():
        start_query(
            stream_table(spark, str(tmp_path), name, files_per_batch=1), str(output)
        ).awaitTermination()

    for part in parts[:2]:
        append_source_file(part, tmp_path, name)
    process_available()
    for commit in ("1", ".1.crc"):
        (output / "checkpoint" / "commits" / commit).unlink()
    os.utime(append_source_file(parts[2], tmp_path, name), (1e9, 1e9))
    process_available()
    return str(output)


@pytest.mark.parametrize(
    "start, read, sql",
    [
        (
            ratings.track_popularity,
            ratings.read_popularity,
            streams_sql.STREAM_ITEM_POPULARITY,
        ),
        (
            ratings.track_current_ratings,
            ratings.read_current_ratings,
            streams_sql.STREAM_UPSERT_RATINGS,
        ),
        (ratings.track_users, ratings.read_users, streams_sql.STREAM_USER_STATE),
    ],
    ids=["popularity", "current ratings", "users"],
)
def test_rating_feed_tables_match_batch_results(
    spark, small_tables, tmp_path, start, read, sql
):
    output = run_with_crash_recovery(
        spark, small_tables, "rating_feed", start, tmp_path, redeliver=True
    )
    assert_same_table(
        read(spark, output).toArrow(), connect(small_tables).sql(sql).to_arrow_table()
    )


def test_sessions_are_scored_exactly_once(spark, tiny_tables, tmp_path):
    def start(sessions, output):
        return monitoring.score_sessions(sessions, deployed.CLASSIFIER, output)

    output = run_with_crash_recovery(
        spark, tiny_tables, "qoe_sessions", start, tmp_path, True
    )
    conn = connect(tiny_tables)
    expected = conn.sql(streams_sql.STREAM_SCORE_SESSIONS).to_arrow_table()
    assert_same_table(monitoring.read_daily_groups(spark, output).toArrow(), expected)
    assert_same_table(
        read_published(spark, output, "daily_metrics").toArrow(), expected
    )
    session_ids = conn.sql(
        "SELECT DISTINCT session_id FROM qoe_sessions ORDER BY 1"
    ).fetchall()
    assert (
        rows(spark.read.parquet(f"{output}/predictions"), "session_id") == session_ids
    )


def test_duplicate_events_are_partially_deduplicated_before_shuffle(
    spark, table, tmp_path
):
    events = [(1, 7, 3, 5.0, 1)] * 5000 + [(2, 7, 3, 1.0, 2)]
    append_source_file(
        table(events, f"event_id bigint, {samples.RATINGS}").toArrow(),
        tmp_path,
        "rating_feed",
    )
    query = ratings.track_popularity(
        stream_table(spark, str(tmp_path), "rating_feed"), str(tmp_path)
    )
    query.awaitTermination()
    assert rows(read_published(spark, str(tmp_path), "popularity")) == [(3, 2, 3.0, 1)]
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 5
    )


def test_weekly_calibration(spark, tiny_tables, tmp_path):
    output = run_with_crash_recovery(
        spark,
        tiny_tables,
        "qoe_predictions",
        monitoring.track_calibration,
        tmp_path,
        False,
    )
    expected = connect(tiny_tables).sql(streams_sql.STREAM_CALIBRATION).to_arrow_table()
    assert_same_table(monitoring.read_calibration(spark, output).toArrow(), expected)
    assert_same_table(
        read_published(spark, output, "weekly_calibration").toArrow(), expected
    )


def test_requests_are_served_exactly_once(spark, tiny_tables, tmp_path):
    model = deployed.hybrid(spark, tiny_tables)

    def start(requests, output):
        return serving.serve_requests(requests, model, output)

    output = run_with_crash_recovery(
        spark, tiny_tables, "rec_requests", start, tmp_path, redeliver=False
    )
    expected = (
        connect(tiny_tables).sql(streams_sql.STREAM_SERVE_REQUESTS).to_arrow_table()
    )
    assert_same_table(serving.read_answers(spark, output).toArrow(), expected)


def test_running_stream_switches_to_each_refitted_model(
    spark, table, tmp_path, monkeypatch
):
    """Replayed batches and batches containing only redelivered events must not publish a new model version."""
    release_calls = []
    original_release = Scorer.release
    monkeypatch.setattr(
        Scorer, "release", lambda scorer: release_calls.append(original_release(scorer))
    )
    history = table(samples.SAMPLE_RATINGS, samples.RATINGS)
    movies = table(samples.SAMPLE_MOVIES, samples.MOVIES)
    model_dir = str(tmp_path / "model")
    output = str(tmp_path / "serving")

    def ingest_and_refit(events):
        append_source_file(
            table(events, f"event_id bigint, {samples.RATINGS}").toArrow(),
            tmp_path,
            "rating_feed",
        )
        feed = stream_table(spark, str(tmp_path), "rating_feed")
        config = RecommenderConfig(n_components=2)
        serving.refresh_model(
            feed, history, movies, [], model_dir, str(tmp_path / "refit"), config
        ).awaitTermination()

    def send_request(request_id):
        append_source_file(
            table([(request_id, 20, 1, [1], [])], samples.REQUEST_SCHEMA).toArrow(),
            tmp_path,
            "rec_requests",
        )

    ingest_and_refit([(1, 4, 5, 3.0, 20), (2, None, None, None, None)])
    for commit in ("0", ".0.crc"):
        (tmp_path / "refit" / "checkpoint" / "commits" / commit).unlink()
    ingest_and_refit([(1, 4, 5, 3.0, 20)])
    send_request(1)
    requests = stream_table(spark, str(tmp_path), "rec_requests")
    query = serving.serve_latest_model(requests, model_dir, output, every="1 second")
    try:
        query.processAllAvailable()
        ingest_and_refit([(1, 4, 5, 3.0, 20), (3, 20, 1, 5.0, 21)])
        send_request(2)
        query.processAllAvailable()
    finally:
        query.stop()
    responses = serving.read_answers(spark, output, with_version=True)
    assert rows(responses, "request_id", "model_version", "cold") == [
        (1, 1, True),
        (2, 2, False),
    ]
    assert (
        spark.read.parquet(str(tmp_path / "refit" / "events")).count() == 3
        and len(release_calls) == 1
    )


def test_later_requests_use_model_refitted_with_feed_users(spark, tiny_tables):
    conn = connect(tiny_tables)
    users_sql = "SELECT user_id FROM {} WHERE user_id + item_id + rating IS NOT NULL"
    base_users, feed_users = (
        set(conn.sql(users_sql.format(name)).df().user_id)
        for name in ("ratings", "rating_feed")
    )
    requests = conn.sql("FROM rec_requests ORDER BY request_id").fetchall()
    min_ts, max_ts = conn.sql(
        "SELECT min(requested_at), max(requested_at) FROM rec_requests"
    ).fetchall()[0]
    responses = rows(streams.stream_refresh_model(spark, tiny_tables))
    for response, (request_id, user_id, ts, k, history, seen) in zip(
        responses, requests, strict=True
    ):
        version, known_users = (
            (1, base_users)
            if ts - min_ts < max_ts - ts
            else (2, base_users | feed_users)
        )
        is_cold_start = user_id not in known_users or not set(history or []) - {None}
        assert (
            response[:3] == (request_id, user_id, is_cold_start)
            and response[4] == version
        )
        assert len(set(response[3]) - set(seen or [])) == (10 if k is None else k)
