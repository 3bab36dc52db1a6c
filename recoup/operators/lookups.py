"""Label enrichment from manually maintained lookup tables.

A null or unmatched key gets a null label, and a key with duplicate lookup entries is counted once per entry.
``recoup.quality.attribution.lookup_key_audit`` reports the affected spend.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from recoup.functions import alias_exprs
from recoup.operators.joins import broadcast_if_small


def with_tier(df: DataFrame, country_tier: DataFrame) -> DataFrame:
    """Add the market ``tier`` of each row's ``country_code``."""
    return df.join(broadcast_if_small(country_tier), "country_code", "left")


def with_campaign_label(
    totals_df: DataFrame, lookup_df: DataFrame, label_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``label_col`` from ``lookup_df``, joining on ``campaign`` and ``source``.

    Takes aggregated totals rather than raw rows, so a high-volume campaign does not skew the join. Duplicate
    lookup entries multiply the ``measures`` by their count instead of fanning out the rows.
    """
    label_counts_df = lookup_df.groupBy("campaign", "source", label_col).agg(
        *alias_exprs(listings="count(*)")
    )
    dtypes = dict(totals_df.dtypes)
    # With a higher-precision multiplier, Spark would reduce the product's decimal scale to make it fit.
    multiplier = "CAST(coalesce(listings, 1) AS DECIMAL(9, 0))"
    scaled_measures = {
        name: expr(f"CAST({name} * {multiplier} AS {dtypes[name]})")
        for name in measures
    }
    return (
        totals_df.join(label_counts_df, ["campaign", "source"], "left")
        .withColumns(scaled_measures)
        .drop("listings")
    )
