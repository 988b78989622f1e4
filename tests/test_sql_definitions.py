"""Test that each query returns the same rows as its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimtide.catalog import get_named_queries, load_sql_definitions
from claimtide.operators.skew import HOT_KEY_ROWS_CONF
from tests.comparison import assert_matches_sql

QUERIES = get_named_queries()
DEFINITIONS = load_sql_definitions()
QUERIES_WITH_SQL = [name for name in QUERIES if name in DEFINITIONS]
SKEW_HANDLING_QUERIES = (
    "adjudication_turnaround",
    "amendment_changes",
    "claim_eligibility",
    "claim_version_history",
    "dead_letter_triage",
    "denial_overturns",
    "dq_row_quarantine",
    "high_cost_members",
    "member_running_spend",
    "pending_backlog",
    "procedure_price_outliers",
    "provider_networks",
    "status_transitions",
    "stream_overdue_claims",
)
CASES = [
    *((name, "sample") for name in QUERIES_WITH_SQL),
    *((name, "awkward") for name in QUERIES_WITH_SQL),
    *((name, "hot") for name in SKEW_HANDLING_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_extract, awkward_extract):
    """Run the selected cases concurrently, since one query on small data leaves most cores idle."""
    skew_session = spark.newSession()
    skew_session.conf.set(HOT_KEY_ROWS_CONF, 8)
    scenarios = {
        "sample": (spark, small_extract),
        "awkward": (spark, awkward_extract),
        "hot": (skew_session, awkward_extract),
    }

    def compare(name: str, data: str) -> int:
        session, extract = scenarios[data]
        return assert_matches_sql(
            QUERIES[name](session, extract), DEFINITIONS[name], extract
        )

    selected = (
        i.callspec.params for i in request.session.items if i.parent is request.node
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case) for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_sql_definition(comparisons, name, data):
    row_count = comparisons[name, data].result()
    assert row_count > 0
