"""Run the end-to-end pipeline, from message ingestion to Gold."""

from dataclasses import dataclass, replace

from claimtide.lake import Lake
from claimtide.plans.aggregate import run_aggregate
from claimtide.plans.refine import RefineReport, run_refine
from claimtide.plans.running_check import check_new_bronze
from claimtide.quality.gate import DEFAULT_THRESHOLD, Verdict, check_layer
from claimtide.sources.feeds import Feed
from claimtide.streaming.ingest import IngestSettings, run_ingest


@dataclass(frozen=True)
class RunReport:
    """Results of the Bronze and Silver quality checks and the Silver merge."""

    bronze: Verdict
    refined: RefineReport
    silver: Verdict


def run_all(
    feed: Feed,
    lake: Lake,
    settings: IngestSettings = IngestSettings(),
    threshold: float = DEFAULT_THRESHOLD,
    incremental: bool = False,
    halt_on_failure: bool = False,
) -> RunReport:
    """Ingest pending messages, validate Bronze, merge into Silver, validate Silver and update Gold.

    Each job is idempotent and reads only the previous job's stored output, so rerunning recovers
    from a failure at any stage. Failed checks are recorded and logged; since invalid rows are
    quarantined anyway, they stop the run only with `halt_on_failure`. An `incremental` run reads
    only new Bronze rows; Silver is updated in place, so its check always scans the full table.
    """

    def run_quality_check(layer: str) -> Verdict:
        if incremental and layer == "bronze":
            result = check_new_bronze(lake, threshold)
        else:
            result = check_layer(lake, layer, threshold)
        return result.enforce() if halt_on_failure else result

    run_ingest(feed, lake, replace(settings, trigger_interval=None))
    bronze_result = run_quality_check("bronze")
    refine_report = run_refine(lake, incremental)
    silver_result = run_quality_check("silver")
    run_aggregate(lake, incremental)
    return RunReport(bronze_result, refine_report, silver_result)
