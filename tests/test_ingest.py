"""Tests for the ingest job and dead-letter replay. All malformed messages are synthetic."""

import logging
import os
import time
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from claimtide.catalog import load_sql_definitions
from claimtide.claims import NUMBER, build_schema
from claimtide.plans.refine import run_refine
from claimtide.sources.feeds import KafkaFeed
from claimtide.sources.tables import Table
from claimtide.streaming import consumer, queries
from claimtide.streaming.dead_letters import run_replay
from claimtide.streaming.ingest import (
    OUTPUTS,
    IngestSettings,
    run_ingest,
    read_stored_messages,
)
from tests.builders import (
    NOON,
    RUN_ONCE_SETTINGS,
    body,
    crash,
    make_feed,
    make_messages_df,
    table,
)
from tests.comparison import assert_matches_sql, rows_of
from tests.work import spy_on_dataframe_method


def get_message_sinks(lake) -> list[tuple]:
    return rows_of(read_stored_messages(lake), "message_id", "sink")


def test_routes_each_message_to_one_table_with_ingest_metadata(spark, lake, tmp_path):
    feed = make_feed(
        tmp_path, make_messages_df(spark, body(), body(), "cut {", None, b"\xff")
    )
    run_ingest(feed, lake, replace(RUN_ONCE_SETTINGS, source="clearing house"))
    assert rows_of(lake.bronze.read(), "message_id", "_source") == [
        (0, "clearing house"),
        (1, "clearing house"),
    ]
    assert rows_of(
        lake.dead_letters.read(), "message_id", "raw_body", "_raw_bytes"
    ) == [
        (2, "cut {", None),
        (3, None, None),
        (4, "\N{REPLACEMENT CHARACTER}", b"\xff"),
    ]
    assert lake.dead_letters.path == lake.bronze_path + "_dlq"
    assert read_stored_messages(lake).where("_ingested_at IS NULL").count() == 0


def test_batch_size_is_bounded(spark, lake, tmp_path):
    feed = make_feed(
        tmp_path, make_messages_df(spark, *[body()] * 10), events_per_file=2
    )
    run_ingest(feed, lake, replace(RUN_ONCE_SETTINGS, events_per_batch=5))
    batch_sizes_df = lake.bronze.read().groupBy("ingest_batch").count()
    assert rows_of(batch_sizes_df, "count") == [(2,), (4,), (4,)]


def test_slices_oversized_file_and_recovers_from_crash_between_slices(
    spark, lake, tmp_path
):
    feed = make_feed(tmp_path, make_messages_df(spark, *[body(), "noise"] * 20))
    batch_ids = []
    crash_settings = replace(
        RUN_ONCE_SETTINGS,
        events_per_batch=16,
        after_batch=lambda batch_id: batch_id and crash(),
    )
    with pytest.raises(StreamingQueryException):
        run_ingest(feed, lake, crash_settings)
    written_files = set(Path(lake.bronze_path).rglob("part-*"))
    feed.publish(make_messages_df(spark, body(), first_id=40))
    run_ingest(
        feed,
        lake,
        replace(RUN_ONCE_SETTINGS, events_per_batch=None, after_batch=batch_ids.append),
    )

    assert get_message_sinks(lake) == [
        (n, "dead_letter" if n % 2 else "bronze") for n in range(41)
    ]
    batch_sizes = rows_of(
        read_stored_messages(lake).groupBy("ingest_batch").count(), "count"
    )
    assert max(batch_sizes) <= (16,) and batch_ids == list(range(1, len(batch_sizes)))
    assert written_files and all(file.exists() for file in written_files)


def test_bronze_files_respect_feed_events_per_file_limit(spark, lake, tmp_path):
    event_count = lake.bronze_feed.events_per_file + 1
    run_ingest(
        make_feed(
            tmp_path, make_messages_df(spark, *[body()] * event_count), event_count
        ),
        lake,
        RUN_ONCE_SETTINGS,
    )
    assert len(lake.bronze.read().inputFiles()) == 2


def test_each_output_drains_backlog_independently(spark, small_extract):
    result_df = queries.stream_backlog_drain(spark, small_extract)
    expected_sql = f"""
        SELECT message_id, if(accepted, 'bronze', 'dead_letter') AS sink,
            if(accepted, claim_id, NULL) AS claim_id, enqueued_at
        FROM ({load_sql_definitions()["decoded_messages"]})"""
    row_count = assert_matches_sql(
        result_df.drop("batch_number"), expected_sql, small_extract
    )
    assert max(rows_of(result_df.groupBy("batch_number").count(), "count")) <= (
        -(-row_count // 4),
    )


def test_sliced_backlog_is_cached_once_per_output_with_pruned_columns(
    spark, lake, tmp_path, monkeypatch
):
    feed = make_feed(
        tmp_path,
        make_messages_df(spark, *[body(), body(claim_amount="5"), "noise"] * 10),
    )
    cached_dfs = spy_on_dataframe_method(monkeypatch, spark, "persist")
    for output in OUTPUTS:
        run_ingest(
            feed,
            lake,
            replace(RUN_ONCE_SETTINGS, events_per_batch=16, strict=True),
            only=output,
        )
    cached_columns = [
        {"service_date", "raw_body"}.intersection(df.columns) for df in cached_dfs
    ]
    assert cached_columns == [{"service_date"}, {"raw_body"}]
    assert get_message_sinks(lake) == [
        (n, "dead_letter" if n % 3 else "bronze") for n in range(30)
    ]
    failures_df = (
        lake.dead_letters.read()
        .select("_failure_reason", "_mistyped_fields")
        .distinct()
    )
    expected = [("mistyped_field", ["claim_amount"]), ("schema_validation_failure", [])]
    assert rows_of(failures_df) == expected


def test_rejects_combined_run_after_single_output_run(spark, lake, tmp_path):
    feed = make_feed(tmp_path, make_messages_df(spark, body(), "noise"))
    run_ingest(feed, lake, RUN_ONCE_SETTINGS, only="dead_letters")
    with pytest.raises(ValueError, match="repeat messages"):
        run_ingest(feed, lake, RUN_ONCE_SETTINGS)
    assert get_message_sinks(lake) == [(1, "dead_letter")]


def test_ingests_backfilled_file_regardless_of_age(spark, lake, tmp_path):
    feed = make_feed(tmp_path, make_messages_df(spark, body()))
    run_ingest(feed, lake, RUN_ONCE_SETTINGS)
    existing_files = set(Path(feed.path).iterdir())
    feed.publish(make_messages_df(spark, body(), first_id=1))
    for file in set(Path(feed.path).iterdir()) - existing_files:
        os.utime(file, (time.time() - 30 * 86_400,) * 2)
    run_ingest(feed, lake, RUN_ONCE_SETTINGS)
    assert get_message_sinks(lake) == [(0, "bronze"), (1, "bronze")]


def test_reader_fails_on_missing_bronze_file(spark, lake, tmp_path):
    run_ingest(
        make_feed(tmp_path, make_messages_df(spark, body())), lake, RUN_ONCE_SETTINGS
    )

    def delete_file_then_read(batch_df, _):
        next(Path(lake.bronze_path).rglob("part-*")).unlink()
        batch_df.collect()

    stream_df = lake.bronze_feed.open(spark, None)
    settings = replace(RUN_ONCE_SETTINGS, events_per_batch=None)
    with pytest.raises(StreamingQueryException):
        consumer.consume("reader", stream_df, delete_file_then_read, lake, settings)


def test_backdated_replay_reaches_silver(spark, lake, tmp_path):
    run_ingest(
        make_feed(tmp_path, make_messages_df(spark, body(), f"[{body('C2')}]")),
        lake,
        RUN_ONCE_SETTINGS,
    )
    run_refine(lake, incremental=True)
    run_replay(lake, replayed_at=datetime.now(UTC) - timedelta(days=3))
    assert run_refine(lake, incremental=True).inserted == 1


def test_single_file_can_be_decoded_by_multiple_tasks(spark, lake, tmp_path):
    feed = replace(make_feed(tmp_path, make_messages_df(spark, *[body()] * 9)), tasks=3)
    run_ingest(feed, lake, RUN_ONCE_SETTINGS)
    assert get_message_sinks(lake) == [
        (message_id, "bronze") for message_id in range(9)
    ]
    assert len(lake.bronze.read().inputFiles()) == 3


def test_reprocessing_uncommitted_batch_is_idempotent(spark, lake, tmp_path):
    feed = make_feed(tmp_path, make_messages_df(spark, body(), "noise"))
    with pytest.raises(StreamingQueryException):
        run_ingest(feed, lake, replace(RUN_ONCE_SETTINGS, after_batch=crash))
    written_rows = rows_of(read_stored_messages(lake))
    batch_ids = []
    assert len(written_rows) == 2

    feed.publish(make_messages_df(spark, body(), first_id=2))
    for _ in range(2):
        run_ingest(feed, lake, replace(RUN_ONCE_SETTINGS, after_batch=batch_ids.append))
    assert batch_ids == [0, 1]
    assert get_message_sinks(lake) == [(0, "bronze"), (1, "dead_letter"), (2, "bronze")]
    assert rows_of(read_stored_messages(lake).where("message_id < 2")) == written_rows


def test_failure_in_one_output_stops_both_and_is_retried(
    spark, lake, tmp_path, monkeypatch, caplog
):
    original_write = Table.overwrite_one_partition
    failures = iter([True] * 4)
    retry_delays = []

    def flaky_dead_letter_write(target: Table, df):
        if target.path.endswith("_dlq") and next(failures, False):
            raise OSError("could not store: private text")
        return original_write(target, df)

    monkeypatch.setattr(Table, "overwrite_one_partition", flaky_dead_letter_write)
    monkeypatch.setattr(consumer, "sleep", retry_delays.append)
    feed = make_feed(tmp_path, make_messages_df(spark, body(), "private text"))
    with caplog.at_level(logging.INFO, "claimtide"), pytest.raises(
        StreamingQueryException
    ):
        run_ingest(feed, lake, IngestSettings(trigger_interval="1 second"))
    assert retry_delays == [10, 20]
    assert not spark.streams.active

    run_ingest(feed, lake, IngestSettings(trigger_interval=None))
    assert retry_delays == [10, 20, 10]
    assert get_message_sinks(lake) == [(0, "bronze"), (1, "dead_letter")]
    assert "restarting" in caplog.text and "private text" not in caplog.text


@pytest.mark.parametrize("backlog", [[], [body(), "noise"]])
def test_from_latest_applies_only_to_new_consumer(spark, lake, tmp_path, backlog):
    feed = make_feed(tmp_path, make_messages_df(spark, *backlog))
    settings = replace(RUN_ONCE_SETTINGS, from_latest=True)
    run_ingest(feed, lake, settings)
    feed.publish(make_messages_df(spark, body(), "noise", first_id=5))
    run_ingest(feed, lake, settings)
    assert get_message_sinks(lake) == [(5, "bronze"), (6, "dead_letter")]


def test_second_consumer_does_not_overwrite_existing_batches(spark, lake, tmp_path):
    run_ingest(
        make_feed(tmp_path / "a", make_messages_df(spark, body())),
        lake,
        RUN_ONCE_SETTINGS,
    )
    other_lake = replace(lake, progress_path=str(tmp_path / "other progress"))
    run_ingest(
        make_feed(tmp_path / "b", make_messages_df(spark, body(), first_id=1)),
        other_lake,
        RUN_ONCE_SETTINGS,
    )
    assert get_message_sinks(lake) == [(0, "bronze"), (1, "bronze")]


def test_schema_evolution_keeps_old_files_and_reads_new_fields_as_null(
    spark, lake, tmp_path
):
    payload = body(allowed_amount=80, undeclared=1)
    feed = make_feed(tmp_path, make_messages_df(spark, payload))
    run_ingest(feed, lake, RUN_ONCE_SETTINGS)
    (old_file,) = Path(lake.bronze_path).rglob("part-*")

    evolved_lake = replace(lake, extra_fields=build_schema(allowed_amount=NUMBER))
    feed.publish(make_messages_df(spark, payload, first_id=1))
    run_ingest(feed, evolved_lake, RUN_ONCE_SETTINGS)
    assert rows_of(evolved_lake.bronze.read(), "message_id", "allowed_amount") == [
        (0, None),
        (1, 80.0),
    ]
    assert old_file.exists()
    stored_df = spark.read.option("mergeSchema", True).parquet(lake.bronze_path)
    assert "undeclared" not in stored_df.columns


def test_replay_ingests_recoverable_messages_once_and_retains_dead_letters(
    spark, lake, tmp_path
):
    feed = make_feed(
        tmp_path, make_messages_df(spark, body(), f"[{body()}]", f"[{body()}]", "noise")
    )
    run_ingest(feed, lake, RUN_ONCE_SETTINGS)
    assert [run_replay(lake), run_replay(lake, replayed_at=NOON)] == [2, 0]
    assert lake.dead_letters.read().count() == 3
    events_df = lake.bronze.read()
    assert rows_of(events_df, "_source") == [
        ("event_hubs",),
        ("replay:array",),
        ("replay:array",),
    ]
    assert (
        events_df.select(*lake.event_schema.names, "enqueued_at").distinct().count()
        == 1
    )


def test_kafka_reader_options_and_record_conversion(spark):
    # The broker address and credentials are placeholders.
    feed = KafkaFeed(
        "broker.invalid:9093", "claims", {"kafka.sasl.jaas.config": "made-up login"}
    )
    assert feed.reader_options(50_000, from_latest=True) == {
        "kafka.bootstrap.servers": "broker.invalid:9093",
        "subscribe": "claims",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "50000",
        "kafka.sasl.jaas.config": "made-up login",
    }
    assert "login" not in repr(feed)
    schema = "partition int, offset long, timestamp timestamp, value binary"
    records_df = table(spark, schema, (0, 5, NOON, b"a"), (1, 5, NOON, None))
    assert rows_of(feed.to_messages(records_df)) == [
        (5, NOON, b"a"),
        (2**48 + 5, NOON, None),
    ]
