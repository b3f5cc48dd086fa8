"""Cleaning of raw test extracts: ordered filters, date parsing and recodes.

Every rule is a row-level predicate, so cleaning is a single narrow stage per
input split. The only shuffle is the de-duplication of re-delivered copies
(equal ``record_id``), done after filtering and projecting so that as few
bytes as possible cross the network.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise import profiles as P
from screenwise.functions.dates import age_years, calendar_month, calendar_weekday, parse_date
from screenwise.functions.text import to_number
from screenwise.operators import recodes as R

DEFAULT_AS_OF = "2023-07-01"

CLEAN_COLUMNS = [
    "record_id", "result", "gender", "ever_tested", "months_since_test", "key_population",
    "marital_status", "disabled", "tested_as", "entry_point", "strategy", "tb_screening",
    "self_tested", "age", "test_month", "test_weekday", "county", "site_code", "facility_name",
]

NATIONAL_COLUMNS = [
    "record_id", "result", "age", "key_population", "gender", "ever_tested", "marital_status",
    "months_since_test", "entry_point", "strategy", "tb_screening", "disabled", "test_month",
    "test_weekday", "facility_name", "county", "site_code", "patient_key",
]


def _date(value: str) -> Column:
    return F.lit(_dt.date.fromisoformat(value))


def with_parsed_fields(raw: DataFrame, profile: P.Profile = P.COUNTY) -> DataFrame:
    """Add typed ``dob_date``, ``test_day``, ``months_num`` and the calendar features."""
    typed = {
        "dob_date": parse_date("dob", profile.date_order),
        "test_day": parse_date("test_date", profile.date_order),
    }
    if "months_since_test" in raw.columns:
        typed["months_num"] = to_number("months_since_test")
    return raw.withColumns(typed).withColumns(
        {
            "age": age_years("dob_date", "test_day"),
            "test_month": calendar_month("test_day"),
            "test_weekday": calendar_weekday("test_day"),
        }
    )


def cleaning_rules(profile: P.Profile = P.COUNTY, as_of: str = DEFAULT_AS_OF) -> list[tuple[str, Column]]:
    """Ordered (rule name, keep condition) pairs over a frame from :func:`with_parsed_fields`."""
    lo, hi = profile.months_range
    rules = [
        ("definitive_result", F.col("result").isin("Positive", "Negative")),
        ("initial_test", F.col("test_type").isin("Initial", "Initial Test")),
        ("dates_parse", F.col("dob_date").isNotNull() & F.col("test_day").isNotNull()),
        ("birth_after_1920", F.col("dob_date") > _date(profile.birth_after)),
        ("date_window", (F.col("test_day") >= _date(profile.window_start)) & (F.col("test_day") < _date(as_of))),
        ("birth_before_test", F.col("dob_date") <= F.col("test_day")),
        ("known_history", F.col("ever_tested").isin("Yes", "No")),
        ("months_in_range", F.col("months_num").isNull() | F.col("months_num").between(lo, hi)),
    ]
    if profile.tb_filter:
        rules.append(
            ("tb_screened", F.col("tb_screening").isNotNull() & (F.lower(F.col("tb_screening")) != F.lit("not done")))
        )
    return rules


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule a row fails, or null when it passes them all."""
    expr = None
    for name, keep in rules:
        failed = ~F.coalesce(keep, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def first_failed_step(rules: list[tuple[str, Column]]) -> Column:
    """1-based index of the first failed rule, or ``len(rules) + 1`` when all pass."""
    expr = None
    for i, (_, keep) in enumerate(rules, start=1):
        failed = ~F.coalesce(keep, F.lit(False))
        expr = F.when(failed, F.lit(i)) if expr is None else expr.when(failed, F.lit(i))
    return expr.otherwise(F.lit(len(rules) + 1))


def recoded_columns(profile: P.Profile = P.COUNTY) -> dict[str, Column]:
    months = F.col("months_num")
    if profile.zero_months_if_never_tested:
        months = F.when(F.col("ever_tested") == F.lit("No"), F.lit(0.0)).otherwise(months)
    cols = {
        "months_since_test": months,
        "key_population": R.key_population_group("key_population", profile),
        "marital_status": R.marital_group("marital_status", "age", profile),
        "disabled": R.disability_group("disabled", profile),
        "entry_point": R.entry_group("entry_point", profile),
        "strategy": R.strategy_group("strategy", profile),
        "tb_screening": R.tb_group("tb_screening", profile),
    }
    if profile.has_tested_as:
        cols["tested_as"] = R.tested_as_group("tested_as")
    if profile.has_self_tested:
        cols["self_tested"] = R.self_tested_group("self_tested")
    return cols


def _with_first_failure(parsed: DataFrame, rules: list[tuple[str, Column]], as_step: bool) -> DataFrame:
    """Evaluate the rule chain once per row.

    Catalyst substitutes projected expressions into a filter it pushes down,
    so filtering on the parsed dates directly would parse each date once per
    rule that reads it. Producing the first-failure marker from a one-element
    generator keeps it a single evaluation: filters on generator output are
    not pushed below the generator.
    """
    marker = first_failed_step(rules) if as_step else first_failed_rule(rules)
    return parsed.select("*", F.inline(F.array(F.struct(marker.alias("_first_failure")))))


def clean_records(
    raw: DataFrame, profile: P.Profile = P.COUNTY, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Filter, type and recode raw test records; one row per ``record_id``.

    Copies of a record are identical, so ``distinct`` over the projected
    columns (a hash aggregate with map-side combine) removes them after the
    filter has already shrunk the data.
    """
    rules = cleaning_rules(profile, as_of)
    marked = _with_first_failure(with_parsed_fields(raw, profile), rules, as_step=True)
    kept = marked.filter(F.col("_first_failure") == F.lit(len(rules) + 1)).withColumns(recoded_columns(profile))
    columns = NATIONAL_COLUMNS if profile.keep_patient_key else CLEAN_COLUMNS
    kept = kept.select(*columns).withColumn("months_since_test", F.col("months_since_test").cast("double"))
    return kept.distinct()


def quarantined_records(
    raw: DataFrame, profile: P.Profile = P.COUNTY, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Dropped records with the first rule each failed, once per ``record_id``."""
    marked = _with_first_failure(with_parsed_fields(raw, profile), cleaning_rules(profile, as_of), as_step=False)
    return (
        marked.filter(F.col("_first_failure").isNotNull())
        .select("record_id", F.col("_first_failure").alias("failed_rule"), *[c for c in raw.columns if c != "record_id"])
        .dropDuplicates(["record_id"])
    )


def cleaning_funnel(raw: DataFrame, profile: P.Profile = P.COUNTY, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Records left after each rule, in rule order; step 0 counts all distinct records.

    One thin shuffle (record id and first failed step), then one global
    aggregate of conditional counts.
    """
    rules = cleaning_rules(profile, as_of)
    parsed = with_parsed_fields(raw, profile)
    per_record = (
        parsed.select("record_id", first_failed_step(rules).alias("fail_step"))
        .groupBy("record_id")
        .agg(F.min("fail_step").alias("fail_step"))
    )
    counts = per_record.agg(
        *[F.count_if(F.col("fail_step") > F.lit(k)).alias(f"s{k}") for k in range(len(rules) + 1)]
    )
    names = ["extract"] + [name for name, _ in rules]
    stack = ", ".join(f"{k}, '{name}', s{k}" for k, name in enumerate(names))
    return counts.selectExpr(f"stack({len(names)}, {stack}) as (step, rule, remaining)").select(
        F.col("step").cast("int"), "rule", F.col("remaining").cast("bigint")
    )


def record_dates(raw: DataFrame, profile: P.Profile = P.COUNTY) -> DataFrame:
    """Parsed dates and derived calendar fields, one row per ``record_id``."""
    parsed = with_parsed_fields(raw.select("record_id", "dob", "test_date"), profile)
    return parsed.select(
        "record_id",
        F.col("dob_date").alias("dob"),
        F.col("test_day").alias("test_date"),
        "age",
        "test_month",
        "test_weekday",
    ).dropDuplicates(["record_id"])
