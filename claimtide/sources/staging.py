"""Staged multi-partition writes with crash recovery.

Replacing partitions is not atomic, so new data is first written to a staging directory and recorded
in a journal. A run that finds an unfinished change in the journal completes it before continuing.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from claimtide.sources.files import Journal, ScratchFolder
from claimtide.sources.tables import Partition, Table

log = logging.getLogger(__name__)

Plan = dict[str, Any]


class UnfinishedChangeError(RuntimeError):
    """Raised when a table has an in-progress or partially applied change."""


@dataclass(frozen=True)
class StagedChanges:
    """Base class for one type of staged change to a single-writer `table`."""

    table: Table

    def recover(self) -> None:
        """Complete a change that was interrupted while publishing its partitions."""
        entry = self._journal.latest()
        if entry.get("state") == "staged":
            staging_dir = self._folder(entry["staging"])
            self._publish(staging_dir, entry, again=True)
            self._journal.append(state="published", partitions=entry["partitions"])
            log.warning(
                "Completed an interrupted change; %s is no longer needed", staging_dir
            )

    def settled(self) -> Table:
        """Return the table for a consistent read, or raise if a change is unfinished."""
        if not self._is_settled():
            raise UnfinishedChangeError(
                f"Let the job that writes {self.table.path} finish, or rerun it"
            )
        return self.table

    def version(self) -> int:
        """Return a version number that increases with every change, for `changed_since`."""
        return self._journal.size()

    def changed_since(self, version: int) -> set[Partition]:
        """Return the partitions modified since `version`."""
        published = (
            e for e in self._journal.entries(version) if e["state"] == "published"
        )
        return {
            tuple(partition) for entry in published for partition in entry["partitions"]
        }

    @property
    def _journal(self) -> Journal:
        raise NotImplementedError

    def _publish(self, staging_dir: str, plan: Plan, again: bool) -> None:
        """Publish staged data to the table. On a retry (`again`), some may already be published."""
        raise NotImplementedError

    def _is_settled(self) -> bool:
        return self._journal.latest().get("state", "published") == "published"

    def _folder(self, staging_id: str) -> str:
        return f"{self.table.path}/_staging/{staging_id}"

    def _change(self, stage_fn: Callable[[str], Plan]) -> Plan:
        """Stage data with `stage_fn`, then publish the `partitions` in the plan it returns."""
        self.recover()
        scratch_folder = ScratchFolder(self.table.spark, f"{self.table.path}/_staging")
        staging_dir = self._folder(scratch_folder.name)
        try:
            plan = stage_fn(staging_dir)
        except Exception:
            scratch_folder.remove()
            raise
        if plan["partitions"]:
            self._journal.append(state="staged", staging=scratch_folder.name, **plan)
            self._publish(staging_dir, plan, again=False)
        if plan["partitions"] or not self._is_settled():
            self._journal.append(state="published", partitions=plan["partitions"])
        scratch_folder.remove()
        return plan
