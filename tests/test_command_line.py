"""Tests for configuration profiles, the CLI and Spark session settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from claimtide.cli import main
from claimtide.plans.aggregate import compute_control_totals
from claimtide.profiles import Profile
from claimtide.quality.history import daily_report
from claimtide.session import preferring, get_checkpoint_dir, new_work_dir
from claimtide.streaming.current_claims import EventDeduplicator
from tests.builders import body, make_messages_df
from tests.comparison import rows_of

CONFIG_DIR = Path(__file__).parents[1] / "configs"


def test_cli_runs_jobs_sequentially_from_profile(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setenv("CLAIMTIDE_ROOT", str(tmp_path))
    profile_path = str(CONFIG_DIR / "dev.toml")
    messages_df = make_messages_df(spark, body(claim_type="medical"), f"[{body('C2')}]")
    Profile.load(profile_path).message_feed().publish(messages_df.coalesce(1))
    exit_codes = {
        "ingest --once": 0,
        "check bronze": 1,
        "refine --incremental": 0,
        "aggregate": 0,
        "replay": 0,
        "follow silver --once": 0,
        "check silver --sample-rows 10": 0,
        "check gold": 1,
        "run-all --incremental": 0,
        "check-days --since 2025-01-01": 0,
        f"report silver_change_feed {tmp_path}/changes": 0,
        "follow distinct-events --once": 0,
    }
    assert {
        cmd: main([*cmd.split(), "--profile", profile_path]) for cmd in exit_codes
    } == exit_codes
    assert rows_of(compute_control_totals(lake), "claim_count") == [(2,)] * 3
    assert rows_of(EventDeduplicator(lake).read(), "claim_id") == [("C1",), ("C2",)]
    assert (
        rows_of(spark.read.parquet(f"{tmp_path}/changes"), "action")
        == [("ignore",)] * 2
    )
    assert not daily_report(lake).isEmpty()


def test_profile_requires_env_vars_only_for_sections_in_use(spark, monkeypatch):
    # The path, broker and credentials are dummy values.
    monkeypatch.setenv("CLAIMTIDE_ROOT", "/lake")
    monkeypatch.setenv("CLAIMTIDE_BROKERS", "broker.invalid:9093")
    monkeypatch.delenv("CLAIMTIDE_BROKER_LOGIN", raising=False)
    profile = Profile.load(str(CONFIG_DIR / "prod.toml"))
    assert profile.open_lake(spark).quarantine.path == "/lake/restricted/quarantine"
    assert (profile.failure_threshold(), profile.ingest_settings().from_latest) == (
        0.005,
        True,
    )
    with pytest.raises(ValueError, match="CLAIMTIDE_BROKER_LOGIN"):
        profile.message_feed()
    monkeypatch.setenv("CLAIMTIDE_BROKER_LOGIN", "made-up login")
    assert profile.message_feed().options["kafka.sasl.jaas.config"] == "made-up login"


def test_cli_lists_and_runs_queries(spark, small_extract, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "care_episodes" in capsys.readouterr().out
    assert main(["query", "dq_gate", small_extract, str(tmp_path / "result")]) == 0
    results_df = spark.read.parquet(str(tmp_path / "result"))
    assert rows_of(results_df, "layer") == [("bronze",), ("silver",)]


def test_preferred_conf_is_temporary_and_does_not_override_session_conf(
    spark, set_option
):
    preferred_conf = {"example.chosen": "preferred", "example.free": "preferred"}
    set_option("example.chosen", "own")
    with preferring(spark, preferred_conf):
        with preferring(spark, preferred_conf):
            pass
        assert [spark.conf.get(key) for key in preferred_conf] == ["own", "preferred"]
    assert [spark.conf.get(key, None) for key in preferred_conf] == ["own", None]


def test_work_dir_uses_configured_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_work_dir(configured_session, "lake").startswith("hdfs:///shared/lake-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
