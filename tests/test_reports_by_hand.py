"""Test reports on small synthetic inputs against hand-computed rows, mostly for boundary cases."""

import hashlib
from datetime import date, datetime

import pytest

from claimtide.catalog import get_named_reports
from claimtide.claims import COVERAGE_SCHEMA
from tests.builders import NOON, at, bronze, claim, event, make_df, silver
from tests.comparison import assert_same_rows, rows_of

REPORTS = get_named_reports()
JAN, FEB, MAR = (datetime(2025, month, 1) for month in (1, 2, 3))
SERVICE = datetime(2025, 1, 10)
TODAY = NOON.date()


def check(name: str, expected: list[tuple], *columns: str, **tables) -> None:
    assert_same_rows(rows_of(REPORTS[name](**tables), *columns), expected)


def january(day: int) -> date:
    return date(2025, 1, day)


MERGE_REPORTS = {
    "silver_change_feed": [
        ("hidden", "quarantine", None, None, None, None, None, None),
        ("moved", "update", "submitted", "paid", 100.0, 70.0, JAN, FEB),
        ("new", "insert", None, "submitted", None, 100.0, None, JAN),
        ("tied", "ignore", "submitted", "submitted", 100.0, 100.0, JAN, JAN),
    ],
    "layer_reconciliation": [
        (TODAY, None, "quarantined", 1, 100.0),
        (TODAY, "P1", "duplicate", 1, 100.0),
        (TODAY, "P1", "inserted", 1, 100.0),
        (TODAY, "P1", "stale", 1, 5.0),
        (TODAY, "P1", "superseded", 2, 100.0),
        (FEB.date(), "P1", "updated", 1, 70.0),
    ],
    "gold_restatement": [
        ("P1", JAN, 2, 1, 0, 1, 2, 200.0, 200.0),
        ("P1", FEB, 0, 0, 1, 0, 1, 0.0, 70.0),
    ],
    "hidden_valid_versions": [("hidden", at(13), NOON, 100.0, "submitted", "missing")],
    "rejection_report": [
        (None, "null:payer_id", 1, 1, 0),
        ("P1", "invalid:claim_amount_not_positive", 1, 1, 1),
    ],
    "claims_as_of": [(FEB, "P1", 2, 105.0, 0, 2), (MAR, "P1", 3, 175.0, 0, 2)],
}
LIFECYCLE_REPORTS = {
    "claim_version_history": [
        ("C1", 1, "M1", "P1", 100.0, SERVICE, "submitted", at(1), at(4), False),
        ("C1", 2, "M1", "P1", 100.0, SERVICE, "denied", at(4), at(9), False),
        ("C1", 3, "M1", "P1", 80.0, SERVICE, "paid", at(9), None, True),
        ("C2", 1, "M1", None, 100.0, SERVICE, "submitted", NOON, None, True),
    ],
    "amendment_changes": [
        ("P1", "claim_amount", 3, 1, 0, 0),
        ("P1", "diagnosis_codes", 3, 0, 1, 1),
        ("P1", "status", 3, 2, 0, 0),
        *(
            ("P1", name, 3, 0, 0, 0)
            for name in ("member_id", "payer_id", "provider_npi")
        ),
        *(
            ("P1", name, 3, 0, 0, 0)
            for name in ("claim_type", "service_date", "procedure_codes")
        ),
    ],
    "status_transitions": [
        ("submitted", "denied", 1, 1, 1.0, 3.0),
        ("denied", "paid", 1, 1, 1.0, 5.0),
    ],
    "adjudication_turnaround": [
        ("P1", JAN, 1, 1, 3.0, 3.0, 3.0),
        (None, JAN, 1, 0, None, None, None),
    ],
    "denial_overturns": [("N1", 1, 0, 1, 1.0, 80.0)],
    "pending_backlog": [("P1", TODAY, 2, 2, 0), (None, TODAY, 1, 0, 1)],
}


@pytest.mark.parametrize("name", MERGE_REPORTS)
def test_merge_reports_cover_every_outcome(spark, name):
    updates = {
        "service_date": FEB,
        "status": "paid",
        "claim_amount": 70.0,
        "_ingested_at": FEB,
    }
    events = bronze(
        spark,
        event("tied", claim_amount=5.0),
        event("moved", received_at=at(13), **updates),
        event("new", claim_amount=0.0, received_at=at(1), enqueued_at=at(1)),
        *[event("new")] * 2,
        event("hidden"),
        event("hidden", payer_id=None, received_at=at(13)),
    )
    silver_kwargs = {"silver": silver(spark, claim("tied"), claim("moved"))}
    events_only = name in ("rejection_report", "claims_as_of")
    check(
        name,
        MERGE_REPORTS[name],
        bronze=events,
        **({} if events_only else silver_kwargs),
    )


@pytest.mark.parametrize("name", LIFECYCLE_REPORTS)
def test_lifecycle_reports_handle_overturned_denial_and_null_payer(spark, name):
    events = bronze(
        spark,
        event(received_at=None, status="voided"),
        event(received_at=at(1)),
        event(received_at=at(2), diagnosis_codes=None),
        event(received_at=at(4), status="denied"),
        event(received_at=at(4), status="adjusted", enqueued_at=at(13)),
        event(received_at=at(9), status="paid", claim_amount=80.0),
        event("C2", payer_id=None),
    )
    check(name, LIFECYCLE_REPORTS[name], bronze=events)


def test_daily_trend_uses_seven_day_rolling_window(spark):
    days = {1: "denied", 7: "paid", 8: "paid"}
    claims = (
        claim(f"C{d}", service_date=JAN.replace(day=d), status=s)
        for d, s in days.items()
    )
    expected = [
        ("P1", january(1), 1, 1, 1, 100.0, 1.0, None),
        ("P1", january(7), 1, 2, 1, 200.0, 0.5, None),
        ("P1", january(8), 1, 2, 1, 200.0, 0.0, 1.0),
    ]
    check("daily_trend", expected, silver=silver(spark, *claims))


def test_lag_triangle_unreported_estimate_and_rollup(spark):
    claims = silver(
        spark,
        claim("prompt", status="denied"),
        claim("late", received_at=FEB, claim_amount=50.0, provider_npi=None),
        claim("early", service_date=FEB, claim_amount=40.0, member_id="M2"),
    )
    triangle = [(JAN, 0, 100.0, 2 / 3), (JAN, 1, 150.0, 1.0), (FEB, 0, 40.0, 1.0)]
    columns = ("claim_month", "lag_months", "cumulative_amount", "reported_share")
    check("claim_lag_triangle", triangle, *columns, silver=claims)
    estimates = [("P1", JAN, 1, 150.0, 1.0, 150.0), ("P1", FEB, 0, 40.0, 1.5, 60.0)]
    check("unreported_claims_estimate", estimates, silver=claims)
    rollup = rows_of(REPORTS["claims_rollup"](claims))
    assert len(rollup) == 12 and rollup[-1] == (
        7,
        None,
        None,
        None,
        3,
        2,
        1,
        190.0,
        1 / 3,
    )


def test_episode_spans_thirty_day_gap_and_running_spend_resets_yearly(spark):
    days = [datetime(2024, 12, 31), datetime(2025, 1, 30), datetime(2025, 3, 2)]
    voided = claim("void", service_date=datetime(2025, 2, 15), status="voided")
    claims = silver(
        spark, voided, *(claim(f"C{n}", service_date=d) for n, d in enumerate(days))
    )
    first, second, third = (day.date() for day in days)
    episodes = [
        ("M1", 1, first, second, 2, 1, 200.0),
        ("M1", 2, third, third, 1, 1, 100.0),
    ]
    check("care_episodes", episodes, silver=claims)
    spend = [("C0", 100.0, None), ("C1", 100.0, None), ("C2", 200.0, 31)]
    columns = ("claim_id", "spend_to_date", "days_since_previous")
    check("member_running_spend", spend, *columns, silver=claims)


def test_top_five_percent_rounds_up_and_breaks_ties_by_member_id(spark):
    claims = silver(spark, *(claim(f"C{n}", member_id=f"M{n:02}") for n in range(21)))
    expected = [
        ("P1", 2025, f"M0{n}", n + 1, 1, 100.0, 1 / 21, (n + 1) / 21) for n in (0, 1)
    ]
    check("high_cost_members", expected, silver=claims)


def test_coverage_merges_adjacent_periods_and_splits_on_one_day_gap(spark):
    periods = [
        ("P1", 1, 4),
        ("P1", 5, 9),
        ("P1", 11, 31),
        ("P2", 10, 10),
        ("P0", 10, 9),
    ]
    records = (
        ("M1", payer, january(start), january(end)) for payer, start, end in periods
    )
    coverage = make_df(
        spark, (dict(zip(COVERAGE_SCHEMA.names, r)) for r in records), COVERAGE_SCHEMA
    )
    spans = [
        ("M1", "P1", january(1), january(9), 2, None),
        ("M1", "P1", january(11), january(31), 1, 1),
        ("M1", "P2", january(10), january(10), 1, None),
    ]
    check("coverage_spans", spans, coverage=coverage)

    service_dates = {
        "gap": SERVICE,
        "last day": datetime(2025, 1, 31, 23),
        "lapsed": FEB,
    }
    claims = (
        claim(claim_id, service_date=ts) for claim_id, ts in service_dates.items()
    )
    tables = {
        "silver": silver(spark, *claims, claim("other", member_id="M2")),
        "coverage": coverage,
    }
    eligibility = [
        ("gap", "other_payer", "P2", 1),
        ("last day", "covered", None, None),
        ("lapsed", "outside_dates", None, 1),
        ("other", "not_enrolled", None, None),
    ]
    check("claim_eligibility", eligibility, **tables)
    costs = [
        ("P1", JAN, 1, 2, 1, 200.0, 100.0, 200.0),
        ("P1", FEB, 0, 0, 0, 0.0, 100.0, None),
    ]
    check("member_month_cost", [*costs, ("P2", JAN, 1, 0, 0, 0.0, 0.0, 0.0)], **tables)


def test_diagnosis_procedure_pair_requires_five_claims(spark):
    codes = [("d1| D1", "X1")] * 5 + [("D2", "X1")] * 4 + [("D2", "X2"), (None, "X1")]
    rows = (
        claim(f"C{n}", diagnosis_codes=d, procedure_codes=p)
        for n, (d, p) in enumerate(codes)
    )
    claims = silver(spark, *rows)
    check(
        "diagnosis_procedure_pairs", [("D1", "X1", 5, 1.0, 10 / 9, 0.0)], silver=claims
    )
    ranked = [("P1", JAN, n, f"D{n}", 5, 1, 500.0, 5 / 11) for n in (1, 2)]
    check("top_diagnoses", ranked, silver=claims)


def test_provider_outlier_flag_requires_thirty_claims(spark):
    groups = [("N1", "denied")] * 30 + [("N2", "denied")] * 25 + [(None, "paid")] * 55
    claims = (
        claim(f"C{n}", provider_npi=p, status=s) for n, (p, s) in enumerate(groups)
    )
    expected = [
        ("N1", 30, 30, 15.0, 30**0.5, 1.0, True),
        ("N2", 25, 25, 12.5, 5.0, 1.0, False),
    ]
    check("provider_peer_comparison", expected, silver=silver(spark, *claims))


def test_duplicate_billing_ignores_payer_amount_and_code_order(spark):
    claims = silver(
        spark,
        claim(
            "A",
            procedure_codes="X2|X1",
            received_at=None,
            payer_id="P2",
            claim_amount=30.0,
        ),
        claim("B", procedure_codes="X1| X2"),
        claim("C", procedure_codes="X1|X2", status="denied"),
    )
    expected = [("B", "M1", "N1", SERVICE.date(), ["X1", "X2"], 2, 2, 130.0, 30.0)]
    check("duplicate_billing", expected, silver=claims)


def test_price_at_iqr_threshold_is_not_an_outlier(spark):
    amounts = [*map(float, range(1, 19)), 45.0, 45.01]
    claims = silver(
        spark, *(claim(f"C{amount}", claim_amount=amount) for amount in amounts)
    )
    expected = [(f"C{a}", "X1", a, 20, 5.0, 10.0, 15.0, a == 45.01) for a in amounts]
    check("procedure_price_outliers", expected, silver=claims)


def test_audit_sample_selects_thirty_paid_claims_by_hash(spark):
    ids = [f"C{n}" for n in range(33)]
    claims = silver(spark, claim("unpaid"), *(claim(cid, status="paid") for cid in ids))
    sampled = sorted(
        ids, key=lambda cid: hashlib.sha256(f"audit1:{cid}".encode()).hexdigest()
    )[:30]
    expected = [
        (cid, "P1", "MEDICAL", 100.0, n, 33, 1.1) for n, cid in enumerate(sampled, 1)
    ]
    check("audit_sample", expected, silver=claims)
