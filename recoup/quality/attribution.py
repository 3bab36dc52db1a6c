"""Data quality checks for the attribution report and its lookup tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import add_amounts, cast_money, sum_money, total
from recoup.functions.dates import last_observed_day
from recoup.functions.windows import ordered_window
from recoup.keys import SERIES_KEYS
from recoup.operators.joins import null_safe_join
from recoup.operators.scope import on_days
from recoup.runtime import output_folder
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.schemas import REVENUE_MEASURES
from recoup.sources.tables import publish
from recoup.sources.warehouse import Source, Warehouse

LOOKUP_KEY = ("lookup", "key_value", "source")

# Lookup table name -> (key column, source column if part of the key, label column).
LOOKUPS = {
    "country_tier": ("country_code", None, "tier"),
    "campaign_type": ("campaign", "source", "campaign_type"),
    "network_groups": ("campaign", "source", "network_group"),
}


def find_series_violations(attribution: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per series, age and ``problem``, with the offending value and the previous age's value."""
    days = (0, *settings.checkpoints)

    def violation_struct(
        day: int | str, problem: str, found: str = "NULL", previous: str = "NULL"
    ) -> str:
        value_fields = f"{cast_money(found)} AS found_value, {cast_money(previous)} AS previous_value"
        return f"struct({day} AS day, '{problem}' AS problem, {value_fields})"

    # Each row flags checkpoints missing since the previous age. The last row also flags any that are due after it.
    is_missing = "{0} > previous_day AND {0} != day AND {0} <= due_by".format
    rules = {
        **{
            is_missing(checkpoint): violation_struct(checkpoint, "missing_checkpoint")
            for checkpoint in days
        },
        "cost < 0": violation_struct("day", "negative_cost", "cost"),
        "revenue < previous_revenue": violation_struct(
            "day", "revenue_fell", "revenue", "previous_revenue"
        ),
        "cost != previous_cost": violation_struct(
            "day", "cost_changed", "cost", "previous_cost"
        ),
        "users != previous_users": violation_struct(
            "day", "users_changed", "users", "previous_users"
        ),
    }
    violation_exprs = ", ".join(
        f"IF({condition}, {violation}, NULL)" for condition, violation in rules.items()
    )
    return (
        _totals_with_previous_age(attribution.filter(on_days(days)), settings)
        .filter(" OR ".join(rules))
        .selectExpr(*SERIES_KEYS, f"inline(array({violation_exprs}))")
        .filter("problem IS NOT NULL")
    )


def _totals_with_previous_age(attribution: DataFrame, settings: Settings) -> DataFrame:
    window = ordered_window(SERIES_KEYS)
    sums = {
        "users": total("users"),
        "cost": sum_money("cost"),
        "revenue": sum_money(add_amounts(REVENUE_MEASURES)),
    }
    due_by = f"least(nvl2(lead(day) {window}, day, NULL), {last_observed_day(settings.run_date, 'date')})"
    return (
        attribution.filter("date IS NOT NULL")
        .groupBy(*SERIES_KEYS, "day")
        .agg(*alias_exprs(**sums))
        .selectExpr(
            "*",
            *(f"lag({measure}) {window} AS previous_{measure}" for measure in sums),
            f"lag(day, 1, -1) {window} AS previous_day",
            f"{due_by} AS due_by",
        )
    )


def attribution_validation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Store and return every series' missing checkpoints, falling totals, and changing or negative amounts."""
    violations = find_series_violations(
        Warehouse.open(spark, source)["attribution"], settings
    )
    return publish(violations, output_folder(spark, output), "attribution_findings")


def lookup_key_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return referenced lookup keys that are missing, blank, duplicated or conflicting, with the affected spend."""
    tables = Warehouse.open(spark, source)
    unpivot_keys_expr = "stack(3, 'country_tier', geo, NULL, 'campaign_type', c, pid, 'network_groups', c, pid)"
    referenced_keys = (
        tables["attribution"]
        .filter("day = 0")
        .selectExpr(f"{unpivot_keys_expr} AS (lookup, key_value, source)", "cost")
        .groupBy(*LOOKUP_KEY)
        .agg(*alias_exprs(attribution_rows="count(*)", cost=sum_money("cost")))
    )
    lookup_dfs = (
        tables[table_name]
        .dropna(subset=[column for column in (key, source_column) if column])
        .select(
            *alias_exprs(
                lookup=f"'{table_name}'",
                key_value=key,
                source=source_column or "string(NULL)",
                label=label,
            )
        )
        for table_name, (key, source_column, label) in LOOKUPS.items()
    )
    lookup_counts = (
        reduce(DataFrame.unionByName, lookup_dfs)
        .groupBy(*LOOKUP_KEY)
        .agg(
            *alias_exprs(
                matches="count(*)",
                labels="count(DISTINCT struct(label))",
                filled="count(label)",
            )
        )
    )
    problem = """
        CASE WHEN matches = 0 THEN 'missing'
             WHEN labels > 1 THEN 'conflicting'
             WHEN matches > 1 THEN 'repeated'
             WHEN filled = 0 THEN 'blank' END"""
    return (
        null_safe_join(referenced_keys, lookup_counts, LOOKUP_KEY, "left")
        .fillna(0, ["matches", "labels"])
        .selectExpr(
            *LOOKUP_KEY,
            f"{problem} AS problem",
            "matches",
            "labels",
            "attribution_rows",
            "cost",
        )
        .filter("problem IS NOT NULL")
    )
