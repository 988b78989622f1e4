"""Coverage spans, claim eligibility and per-member-per-month (PMPM) cost.

Start and end dates are inclusive, and a null end date means open-ended coverage. Records with no
payer or start date, or that end before they start, are ignored. The remaining records can contain
duplicates and overlaps, so they are never joined directly to claims.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide.functions.calendar import month_number, utc_midnight
from claimtide.functions.money import sum_cents, to_dollars
from claimtide.operators.skew import find_hot_keys, salted_lookup_join

_POLICY_KEYS = ["member_id", "payer_id"]
# End value for open-ended coverage, greater than the day or month number of any date.
_OPEN_END_SENTINEL = 1 << 40


def coverage_spans(coverage: DataFrame) -> DataFrame:
    """Merge coverage records into continuous spans per member and payer, with the gap before each.

    Records are first aggregated to one per start date, so window size and span count are bounded
    by the number of distinct dates, however many records a member has.
    """
    start = F.col("start_date")
    window = Window.partitionBy(*_POLICY_KEYS).orderBy(start)
    prev_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = F.unix_date(start) - prev_max_end - 1
    last_day = F.nullif(F.max("last_day"), F.lit(_OPEN_END_SENTINEL)).cast("int")
    return (
        _filter_valid_coverage(coverage)
        .withColumn(
            "last_day", F.coalesce(F.unix_date("end_date"), F.lit(_OPEN_END_SENTINEL))
        )
        .groupBy(*_POLICY_KEYS, start)
        .agg(
            F.max("last_day").alias("last_day"),
            F.count_distinct("last_day").alias("records"),
        )
        .withColumn("gap", F.when(gap_days > 0, gap_days))
        .withColumn("span", F.count("gap").over(window))
        .groupBy(*_POLICY_KEYS, "span")
        .agg(
            F.min(start).alias("span_start"),
            F.date_from_unix_date(last_day).alias("span_end"),
            F.sum("records").alias("record_count"),
            F.max("gap").cast("int").alias("gap_days"),
        )
        .drop("span")
    )


def claim_eligibility(silver: DataFrame, coverage: DataFrame) -> DataFrame:
    """Check whether each claim's member was covered on the service date.

    `eligibility` is the first match among covered, other_payer, outside_dates and not_enrolled.
    `other_payer_id` is the lowest ID of any other payer covering that date. `days_since_end` is the
    number of days from the end of coverage with the claim's own payer to the service date.

    To handle skew, hot member keys are checked once per payer and date rather than once per claim,
    so the work for each member and payer is bounded by the number of distinct dates.
    """
    member_spans = (
        coverage_spans(coverage)
        .groupBy("member_id")
        .agg(
            F.collect_list(F.struct("payer_id", "span_start", "span_end")).alias(
                "spans"
            )
        )
    )
    visit_key = F.struct(*_POLICY_KEYS, "service_date_dt")
    visits = silver.select("claim_id", *_POLICY_KEYS, "service_date_dt")
    hot_keys = find_hot_keys(visits, ["member_id"])
    if not hot_keys:
        return _check_eligibility(visits, member_spans, "claim_id")
    hot_claims = visits.where(hot_keys.contains_row()).select(
        "claim_id", visit_key.alias("visit")
    )
    hot_visits = hot_claims.select("visit").distinct().select("visit", "visit.*")
    hot_results = salted_lookup_join(
        hot_claims, _check_eligibility(hot_visits, member_spans, "visit"), ["visit"]
    )
    cold_results = _check_eligibility(
        visits.where(~hot_keys.contains_row()), member_spans, "claim_id"
    )
    return cold_results.unionByName(hot_results.drop("visit"))


def _check_eligibility(
    visits: DataFrame, member_spans: DataFrame, key_col: str
) -> DataFrame:
    day = F.col("service_date_dt")
    payer = F.col("payer_id")
    covering_payers = F.filter("spans", lambda span: _span_contains(span, day))[
        "payer_id"
    ]
    lapsed_spans = F.filter(
        "spans", lambda span: (span.payer_id == payer) & (span.span_end < day)
    )
    coverage_checks = visits.join(member_spans, "member_id", "left").select(
        key_col,
        F.array_contains(covering_payers, payer).alias("covered"),
        F.array_contains(F.col("spans.payer_id"), payer).alias("enrolled"),
        F.array_min(F.array_remove(covering_payers, payer)).alias("other_payer_id"),
        F.datediff(day, F.array_max(lapsed_spans["span_end"])).alias("days_since_end"),
    )
    eligibility = (
        F.when(F.col("covered"), "covered")
        .when(F.col("other_payer_id").isNotNull(), "other_payer")
        .when(F.col("enrolled"), "outside_dates")
        .otherwise("not_enrolled")
    )
    return coverage_checks.select(
        key_col,
        eligibility.alias("eligibility"),
        "other_payer_id",
        F.when(~F.col("covered"), F.col("days_since_end")).alias("days_since_end"),
    )


def member_month_cost(silver: DataFrame, coverage: DataFrame) -> DataFrame:
    """Compute spend per enrolled member for each payer and month in Silver, with or without claims.

    A member is enrolled in a month if any of its days is covered. Enrolment is kept as ranges,
    because exploding to one row per member and month would add rows for every outlier service date.
    """
    periods = _build_enrolment_periods(coverage)
    spend = silver.groupBy(*_POLICY_KEYS, "claim_month").agg(
        F.count("*").alias("claims"), sum_cents("claim_amount").alias("cents")
    )
    join_cond = [spend[name] == periods[name] for name in _POLICY_KEYS]
    join_cond.append(
        month_number("claim_month").between(periods.first_month, periods.last_month)
    )
    joined = spend.join(periods, join_cond, "left").select(spend["*"], "first_month")
    is_enrolled = F.col("first_month").isNotNull()

    def sum_where(condition: Column, value_col: str) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(value_col))))

    return (
        joined.unionByName(
            _count_enrolled_members(periods, silver), allowMissingColumns=True
        )
        .groupBy("payer_id", "claim_month")
        .agg(
            F.zeroifnull(F.sum("headcount")).alias("enrolled_members"),
            sum_where(is_enrolled, "claims").alias("claim_count"),
            F.count_if(is_enrolled).alias("claiming_members"),
            to_dollars(sum_where(is_enrolled, "cents")).alias("total_spend"),
            to_dollars(sum_where(~is_enrolled, "cents")).alias("unenrolled_spend"),
        )
        .withColumn("cost_per_member", F.try_divide("total_spend", "enrolled_members"))
    )


def _build_enrolment_periods(coverage: DataFrame) -> DataFrame:
    """Build non-overlapping ranges of month numbers in which a member is enrolled with a payer."""
    start, end = (
        month_number(utc_midnight(date_col)) for date_col in ("start_date", "end_date")
    )
    window = Window.partitionBy(*_POLICY_KEYS).orderBy("first_month")
    prev_max_end = F.max("last_month").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _filter_valid_coverage(coverage)
        .groupBy(*_POLICY_KEYS, start.alias("first_month"))
        .agg(F.max(F.coalesce(end, F.lit(_OPEN_END_SENTINEL))).alias("last_month"))
        .withColumn("first_month", F.greatest("first_month", prev_max_end + 1))
        .where(F.col("first_month") <= F.col("last_month"))
    )


def _count_enrolled_members(periods: DataFrame, silver: DataFrame) -> DataFrame:
    """Count enrolled members per payer and Silver month as a running sum of enrolment changes."""
    deltas = F.stack(
        F.lit(2), "first_month", F.lit(1), F.col("last_month") + 1, F.lit(-1)
    )
    window = Window.partitionBy("payer_id").orderBy("since")
    return (
        periods.select("payer_id", deltas.alias("since", "change"))
        .groupBy("payer_id", "since")
        .agg(F.sum("change").alias("change"))
        .withColumn("headcount", F.sum("change").over(window))
        .withColumn("through", F.lead("since").over(window) - 1)
        .where(F.col("headcount") > 0)
        .withColumn("months", silver.select(F.collect_set("claim_month")).scalar())
        .withColumn("claim_month", F.explode("months"))
        .where(month_number("claim_month").between(F.col("since"), F.col("through")))
        .select("payer_id", "claim_month", "headcount")
    )


def _filter_valid_coverage(coverage: DataFrame) -> DataFrame:
    end = F.col("end_date")
    complete_records = coverage.dropna(subset=["payer_id", "start_date"])
    return complete_records.where(end.isNull() | (end >= F.col("start_date")))


def _span_contains(span: Column, day: Column) -> Column:
    return day.between(span.span_start, F.coalesce(span.span_end, day))
