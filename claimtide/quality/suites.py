"""Expectation suites for each layer, and evaluation of rules configured in a table."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimtide.claims import CLAIM_TYPES, MAX_AMOUNT, STATUSES
from claimtide.quality.expectations import (
    Between,
    Exists,
    Expectation,
    InSet,
    NotNull,
    Unique,
    Unsupported,
    evaluate,
)
from claimtide.session import new_work_dir

# Bronze and Silver expectations; `mostly` is the fraction of values that must pass. Bronze is
# validated as received, before any cleansing.
BRONZE_SUITE = (
    NotNull("claim_id"),
    NotNull("member_id"),
    NotNull("claim_amount"),
    NotNull("payer_id"),
    Between("claim_amount", 0, MAX_AMOUNT, mostly=0.999),
    InSet("claim_type", CLAIM_TYPES, mostly=0.99),
    InSet("status", STATUSES, mostly=0.99),
)
SILVER_SUITE = (
    *BRONZE_SUITE,
    Exists("claim_month"),
    Exists("service_date_dt"),
    Unique("claim_id"),
    NotNull("diagnosis_codes", mostly=0.95),
)
SUITES = {"bronze": BRONZE_SUITE, "silver": SILVER_SUITE}
# Used for row-level quarantine: two events for a claim with the same `received_at` are ambiguous.
EVENT_SUITE = (*BRONZE_SUITE, Unique("version", made_of=("claim_id", "received_at")))

# Each rule adds to the query plan, so large rule tables are evaluated in batches.
RULES_PER_PASS = 200


def evaluate_configured(rules: DataFrame, layers: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate each configured rule against its `layer` table, returning one row per `rule_id`.

    `rules` also has `rule_type`, `column_name` and the optional `min_value`, `max_value`,
    `value_set` and `mostly`. A rule that cannot be evaluated fails with null counts.
    """
    spark = rules.sparkSession
    rule_iterator = rules.toLocalIterator()
    rule_batch = list(islice(rule_iterator, RULES_PER_PASS))
    if len(rule_batch) < RULES_PER_PASS:
        return _evaluate_rule_batch(spark, rule_batch, layers)
    results_dir = new_work_dir(spark, "rule-results")
    while rule_batch:
        _evaluate_rule_batch(spark, rule_batch, layers).write.parquet(
            results_dir, mode="append"
        )
        rule_batch = list(islice(rule_iterator, RULES_PER_PASS))
    return spark.read.parquet(results_dir)


def _evaluate_rule_batch(
    spark: SparkSession, configured: list[Row], layers: Mapping[str, DataFrame]
) -> DataFrame:
    suites = defaultdict(dict)
    for rule in configured:
        suites[rule.layer][rule.rule_id] = _build_expectation(rule)
    empty_df = spark.range(0).select()

    def evaluate_suite(df: DataFrame, suite: Mapping[int, Expectation]) -> DataFrame:
        rule_id = F.get(F.lit(list(suite)), "position").cast("long").alias("rule_id")
        return evaluate(df, list(suite.values())).select(
            rule_id, "evaluated_count", "unexpected_count", "success_ratio", "success"
        )

    empty_results = evaluate_suite(empty_df, {0: Unsupported("")}).limit(0)
    layer_results = (
        evaluate_suite(layers.get(layer, empty_df), suite)
        for layer, suite in suites.items()
    )
    return reduce(DataFrame.union, layer_results, empty_results)


def _build_expectation(rule: Row) -> Expectation:
    column = rule.column_name
    mostly = 1.0 if rule.mostly is None else rule.mostly
    if rule.rule_type == Between.rule:
        return Between(column, rule.min_value, rule.max_value, mostly=mostly)
    if rule.rule_type == InSet.rule:
        values = tuple(value for value in rule.value_set or () if value is not None)
        return InSet(column, values, mostly=mostly)
    expectation_classes = {cls.rule: cls for cls in (NotNull, Unique, Exists)}
    return expectation_classes.get(rule.rule_type, Unsupported)(column, mostly=mostly)
