"""A profile is a TOML file with one environment's paths and settings. See `configs/`."""

import os
import re
import tomllib
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any, Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from claimtide.claims import MESSAGE_SCHEMA
from claimtide.lake import Lake
from claimtide.quality.gate import DEFAULT_THRESHOLD
from claimtide.sources.feeds import Feed, FolderFeed, KafkaFeed
from claimtide.streaming.ingest import IngestSettings


@dataclass(frozen=True, repr=False)
class Profile:
    """The sections of a profile. They may contain credentials, so they are omitted from `repr`."""

    lake: dict[str, Any]
    feed: dict[str, Any] = field(default_factory=dict)
    ingest: dict[str, Any] = field(default_factory=dict)
    quality: dict[str, Any] = field(default_factory=dict)
    spark: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a profile from a TOML file. `${NAME}` in a value refers to an environment variable.

        Variables are resolved lazily, only for the sections a job uses, so batch jobs do not need
        the broker's credentials.
        """
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def open_lake(self, spark: SparkSession) -> Lake:
        """Build a `Lake` from `[lake]`. An optional `root` provides defaults for omitted paths."""
        settings = _expand_env_vars(self.lake)
        if "extra_fields" in settings:
            settings["extra_fields"] = StructType.fromDDL(settings["extra_fields"])
        return (
            Lake.under(spark, **settings)
            if "root" in settings
            else Lake(spark, **settings)
        )

    def message_feed(self) -> Feed:
        """Build a `KafkaFeed` from `[feed]` if it sets a topic, otherwise a `FolderFeed`."""
        settings = _expand_env_vars(self.feed)
        if "topic" in settings:
            return KafkaFeed(**settings)
        return FolderFeed(schema=MESSAGE_SCHEMA, **settings)

    def ingest_settings(self) -> IngestSettings:
        """Return the `[ingest]` settings. Other streaming jobs share their micro-batch options."""
        return IngestSettings(**_expand_env_vars(self.ingest))

    def failure_threshold(self) -> float:
        """Return the maximum fraction of a suite's rules that may fail, from `[quality]`."""
        return self.quality.get("failure_threshold", DEFAULT_THRESHOLD)

    def spark_settings(self) -> dict[str, Any]:
        """Return the Spark configuration from `[spark]`."""
        return _expand_env_vars(self.spark)


def _expand_env_vars(section: dict[str, Any]) -> dict[str, Any]:
    """Return a copy of `section` with environment variables expanded. Raise if any is unset."""
    expanded = dict(section)
    for key, value in section.items():
        if isinstance(value, str):
            expanded[key] = re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
        elif isinstance(value, dict):
            expanded[key] = _expand_env_vars(value)
    return expanded


def _resolve_env_var(match: re.Match) -> str:
    if match[1] not in os.environ:
        raise ValueError(f"The profile needs the environment variable {match[1]}")
    return os.environ[match[1]]
