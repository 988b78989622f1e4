"""Tests that stateful streaming results are independent of batching, batch order and crashes."""

import shutil
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from claimtide.catalog import load_sql_definitions
from claimtide.sources import extracts
from claimtide.sources.feeds import FolderFeed
from claimtide.streaming import state
from claimtide.streaming.consumer import consume
from claimtide.streaming.current_claims import (
    EventDeduplicator,
    LiveTotals,
    run_silver_upsert,
)
from claimtide.streaming.monitors import DenialMonitor, IntakeMonitor, OverdueMonitor
from tests.builders import (
    NOON,
    RUN_ONCE_SETTINGS,
    at,
    body,
    bronze,
    crash,
    event,
    make_feed,
    make_messages_df,
    table,
)
from tests.comparison import assert_matches_sql, rows_of
from tests.unreadable import unreadable


@pytest.mark.parametrize(
    ("stream", "source", "definition"),
    [
        (LiveTotals, extracts.messages, "stream_gold_totals"),
        (IntakeMonitor, extracts.messages, "stream_intake_windows"),
        (EventDeduplicator, extracts.bronze, "stream_drop_resends"),
        (DenialMonitor, extracts.bronze, "stream_denial_alerts"),
        (OverdueMonitor, extracts.bronze, "stream_overdue_claims"),
    ],
)
def test_matches_sql_with_out_of_order_batches_crash_and_empty_batch(
    spark, lake, tmp_path, monkeypatch, awkward_extract, stream, source, definition
):
    monkeypatch.setattr(state, "BATCHES_PER_EPOCH", 2)
    source_df = source(spark, awkward_extract)
    first_df, second_df, third_df = source_df.randomSplit([1.0, 1.0, 1.0], seed=0)
    feed = FolderFeed(str(tmp_path / "feed"), source_df.schema, events_per_file=1_000)
    single_file_settings = replace(RUN_ONCE_SETTINGS, events_per_batch=1_000)
    feed.publish(first_df)
    feed.publish(second_df)
    with pytest.raises(StreamingQueryException):
        stream(lake).run(
            feed,
            replace(
                single_file_settings, after_batch=lambda batch_id: batch_id and crash()
            ),
        )
    feed.publish(source_df.limit(0))
    feed.publish(third_df)
    stream(lake).run(feed, single_file_settings)
    assert_matches_sql(
        stream(lake).read(), load_sql_definitions()[definition], awkward_extract
    )


def test_totals_retract_previous_version_of_amended_claim(spark, lake, tmp_path):
    feed = make_feed(tmp_path, make_messages_df(spark, body(status="denied")))
    totals = LiveTotals(lake)
    assert totals.read().count() == 0
    totals.run(feed, RUN_ONCE_SETTINGS)
    assert rows_of(totals.read().drop("claim_month")) == [("P1", 1, 100.0, 1)]
    amendment = body(payer_id="P2", claim_amount=0.1, received_at=at(13))
    feed.publish(
        make_messages_df(
            spark, amendment, body(received_at=at(14), status=None), first_id=1
        )
    )
    totals.run(feed, RUN_ONCE_SETTINGS)
    assert rows_of(totals.read().drop("claim_month")) == [("P2", 1, 0.1, 0)]


def test_totals_rank_versions_by_received_at_then_arrival(spark, lake, tmp_path):
    first_batch = [
        body("old", payer_id="loses", received_at=None),
        body("early", payer_id="wins", received_at=datetime(1970, 1, 2)),
        body("tied", payer_id="loses"),
    ]
    second_batch = [
        body("old", payer_id="wins", received_at=datetime(1950, 1, 1)),
        body("early", payer_id="loses", received_at=datetime(1969, 12, 31)),
        body("tied", payer_id='a "payer" with  spaces'),
    ]
    feed = make_feed(tmp_path, make_messages_df(spark, *first_batch))
    totals = LiveTotals(lake)
    totals.run(feed, RUN_ONCE_SETTINGS)
    feed.publish(make_messages_df(spark, *second_batch, first_id=-10))
    totals.run(feed, RUN_ONCE_SETTINGS)
    expected = [('a "payer" with  spaces', 1), ("wins", 2)]
    assert rows_of(totals.read(), "payer_id", "claim_count") == expected


@pytest.mark.parametrize("history", [30, 300])
def test_totals_update_state_only_for_claims_in_batch(spark, lake, tmp_path, history):
    history_df = make_messages_df(spark, *(body(f"C{n}") for n in range(history)))
    feed = make_feed(tmp_path, history_df)
    totals = LiveTotals(lake)
    queries = []
    totals.run(feed, RUN_ONCE_SETTINGS)
    with unreadable(tmp_path / "feed", tmp_path / "progress"):
        amendments = [
            body("C1", claim_amount=float(n), received_at=at(n)) for n in (13, 15, 14)
        ]
        feed.publish(
            make_messages_df(
                spark, *amendments, body("new"), first_id=history
            ).coalesce(1)
        )
        totals.run(
            feed,
            replace(
                RUN_ONCE_SETTINGS,
                after_batch=lambda _: queries.extend(spark.streams.active),
            ),
        )
    (query,) = queries
    (state_operator,) = query.lastProgress.stateOperators
    assert (query.lastProgress.numInputRows, state_operator.numRowsUpdated) == (4, 2)
    expected = [("P1", history + 1, history * 100 + 15, 0)]
    assert rows_of(totals.read().drop("claim_month")) == expected


def test_tracks_max_per_key_without_pandas_udf(spark, lake, tmp_path, capsys):
    def make_key_value_df(*pairs: str):
        return table(spark, "key string, value string", *map(tuple, pairs))

    feed = make_feed(tmp_path, make_key_value_df("a3", "a5", "b1"))
    changes = []
    max_per_key_df = state.track_max_per_key(
        feed.open(spark, None), F.col("key"), F.col("value")
    )
    for new_pairs in ((), ("a4", "b1", "c2"), ("a6", "a7", "b0")):
        feed.publish(make_key_value_df(*new_pairs))
        consume(
            "job",
            max_per_key_df,
            lambda batch_df, _: changes.append(rows_of(batch_df)),
            lake,
            RUN_ONCE_SETTINGS,
            "update",
        )
    assert changes == [[("1", None), ("5", None)], [("2", None)], [("7", "5")]]
    max_per_key_df.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "InPandas" not in plan


def test_overdue_monitor_matches_events_without_rereading_earlier_batches(
    spark, lake, tmp_path
):
    def make_event_after(days, claim_id, status):
        return event(claim_id, received_at=NOON + timedelta(days), status=status)

    first_batch = [
        event("in time"),
        event("late"),
        event("never"),
        make_event_after(1, "answer first", "paid"),
    ]
    feed = make_feed(tmp_path, bronze(spark, *first_batch))
    monitor = OverdueMonitor(lake)
    monitor.run(feed, RUN_ONCE_SETTINGS)
    assert monitor.read().count() == 0
    with unreadable(tmp_path / "feed", tmp_path / "progress"):
        decisions = make_event_after(30, "in time", "denied"), make_event_after(
            31, "late", "paid"
        )
        feed.publish(
            bronze(
                spark,
                *decisions,
                event("answer first"),
                make_event_after(40, "C9", "adjusted"),
            )
        )
        monitor.run(feed, RUN_ONCE_SETTINGS)
    overdue_df = monitor.read().select("claim_id", F.col("answered_at").isNotNull())
    assert rows_of(overdue_df) == [("late", True), ("never", False)]


def test_compacted_batch_log_does_not_depend_on_old_epochs(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "BATCHES_PER_EPOCH", 2)
    batch_log = state.CompactedBatchLog(
        lake, str(tmp_path), spark.range(0).schema, lambda df: df.distinct()
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        batch_log.write(spark.range(batch_id, batch_id + 2), batch_id)
    shutil.rmtree(tmp_path / "epoch=0")
    assert rows_of(batch_log.batch(4)) == [(4,), (5,)]
    assert rows_of(batch_log.before(5)) == [(0,), (1,), (2,), (3,), (4,), (4,), (5,)]
    assert rows_of(batch_log.read().distinct()) == [(n,) for n in range(6)]


def test_retried_upsert_batch_leaves_silver_and_quarantine_unchanged(
    spark, lake, tmp_path
):
    feed = make_feed(
        tmp_path, bronze(spark, event(), event(received_at=at(14), status=None))
    )
    with pytest.raises(StreamingQueryException):
        run_silver_upsert(feed, lake, replace(RUN_ONCE_SETTINGS, after_batch=crash))
    rows_before_retry = rows_of(lake.silver.read()), rows_of(lake.quarantine.read())
    run_silver_upsert(feed, lake, RUN_ONCE_SETTINGS)
    assert (
        rows_of(lake.silver.read()),
        rows_of(lake.quarantine.read()),
    ) == rows_before_retry
    assert rows_of(lake.silver.read(), "status", "diagnosis_codes") == [
        ("submitted", ["D1"])
    ]
    assert rows_of(lake.quarantine.read(), "_failure_reasons") == [(["null:status"],)]


def test_denial_alert_requires_minimum_decision_count_and_denial_rate(
    spark, lake, tmp_path
):
    counts_by_payer = {
        "at both limits": (6, 20),
        "too few": (19, 19),
        "too low": (6, 21),
    }
    events = [
        event(f"C{n}", payer_id=payer, status="denied" if n < denied_count else "paid")
        for payer, (denied_count, decision_count) in counts_by_payer.items()
        for n in range(decision_count)
    ]
    monitor = DenialMonitor(lake)
    monitor.run(make_feed(tmp_path, bronze(spark, *events, *events)), RUN_ONCE_SETTINGS)
    assert (
        rows_of(monitor.read().where(F.col("alert")), "payer_id")
        == [("at both limits",)] * 3
    )
