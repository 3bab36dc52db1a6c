"""Refit market tiers to the actual revenue per install in each country."""

from collections import Counter
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import safe_divide
from recoup.operators.revenue import installs_and_revenue, revenue_through
from recoup.operators.scope import is_mature, paid_installs
from recoup.runtime import materialize
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.warehouse import Source, Warehouse

# Two values per country are collected to the driver. Exceeding this limit means the column does not hold country codes.
MAX_COUNTRIES = 100_000


def country_tier_refit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Propose three country tiers by revenue per mature install through the horizon, alongside the current tiers.

    Countries with ``min_installs`` or fewer are excluded. A null ``listed_tier`` means that the country is missing
    from the payback report.
    """
    tables = Warehouse.open(spark, source).checked(
        "installs", "user_revenue", "country_tier"
    )
    mature_df = (
        paid_installs(tables["installs"], settings)
        .filter(is_mature(settings))
        .filter("country_code IS NOT NULL")
    )
    countries_df = materialize(
        installs_and_revenue(
            mature_df.select("install_pk", "install_date", "country_code"),
            tables["user_revenue"],
        )
        .groupBy("country_code")
        .agg(
            *alias_exprs(
                installs="sum(installs)", revenue=revenue_through(settings.horizon)
            )
        )
        .filter(f"installs > {settings.min_installs:d}")
    )
    if (
        len(
            country_totals := countries_df.select("revenue", "installs").take(
                MAX_COUNTRIES + 1
            )
        )
        > MAX_COUNTRIES
    ):
        raise ValueError(
            f"more than {MAX_COUNTRIES} country codes have enough installs"
        )
    installs_by_value = Counter()
    for revenue, installs in country_totals:
        installs_by_value[Fraction(revenue) / installs] += installs

    thresholds = find_tier_thresholds(installs_by_value)
    tier_expr = " + ".join(
        [
            "1",
            *(
                f"int(revenue * {t.denominator}BD < installs * {t.numerator}BD)"
                for t in thresholds
            ),
        ]
    )
    current_tiers_df = (
        tables["country_tier"]
        .groupBy("country_code")
        .agg(*alias_exprs(listed_tier="min(tier)"))
    )
    return countries_df.join(current_tiers_df, "country_code", "left").select(
        *countries_df.columns,
        *alias_exprs(
            install_value=safe_divide("revenue", "installs"),
            listed_tier="listed_tier",
            proposed_tier=f"'T' || ({tier_expr})",
        ),
    )


def find_tier_thresholds(installs_by_value: Mapping[Fraction, int]) -> list[Fraction]:
    """Return the lower bounds of the top two tiers in the three-tier split that minimizes weighted squared error.

    Ties are broken by the smallest first tier, then the smallest second tier; fractions keep the comparison exact.
    The optimal second cut is non-decreasing in the first cut, so a divide-and-conquer search takes O(n log n) steps.
    """
    values = sorted(installs_by_value, reverse=True)
    if len(values) < 3:
        return values
    cum_installs = [0, *accumulate(installs_by_value[value] for value in values)]
    cum_revenue = [0, *accumulate(installs_by_value[value] * value for value in values)]

    def split_error(first_cut: int, second_cut: int) -> Fraction:
        """Return the weighted squared error, omitting the sum-of-squares term that is constant across splits."""
        bounds = ((0, first_cut), (first_cut, second_cut), (second_cut, len(values)))
        return -sum(
            (cum_revenue[stop] - cum_revenue[start]) ** 2
            / (cum_installs[stop] - cum_installs[start])
            for start, stop in bounds
        )

    def search_splits(
        first_cuts: range, low: int, high: int
    ) -> Iterator[tuple[Fraction, int, int]]:
        if first_cuts:
            first_cut = first_cuts[mid := len(first_cuts) // 2]
            yield (
                best := min(
                    (split_error(first_cut, cut), first_cut, cut)
                    for cut in range(max(low, first_cut + 1), high + 1)
                )
            )
            yield from search_splits(first_cuts[:mid], low, best[2])
            yield from search_splits(first_cuts[mid + 1 :], best[2], high)

    _, *cuts = min(search_splits(range(1, len(values) - 1), 2, len(values) - 1))
    return [values[cut - 1] for cut in cuts]
