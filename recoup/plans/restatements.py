"""Apply the attribution provider's restatements as updates, inserts and deletes."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.keys import SERIES_KEYS
from recoup.operators.joins import null_safe_join, null_safe_anti_join
from recoup.runtime import output_folder
from recoup.settings import DEFAULT_SETTINGS, Settings
from recoup.sources.batches import KeyedTable
from recoup.sources.schemas import ATTRIBUTION, RESTATEMENTS
from recoup.sources.warehouse import Source, Warehouse

SERIES_DAY_KEYS = (*SERIES_KEYS, "day")
PRECEDENCE = "struct(pulled_at, restatement_id)"


def latest_restatements(restatements: DataFrame) -> DataFrame:
    """Return the last-pulled restatement per series and age, breaking ties by highest ID. Supports streaming input."""
    value_columns = ", ".join(
        column for column in RESTATEMENTS if column not in SERIES_DAY_KEYS
    )
    latest = restatements.groupBy(*SERIES_DAY_KEYS).agg(
        *alias_exprs(winner=f"max_by(struct({value_columns}), {PRECEDENCE})")
    )
    return latest.selectExpr(*SERIES_DAY_KEYS, "winner.*")


def apply_restatements(attribution: DataFrame, restatements: DataFrame) -> DataFrame:
    """Return the attribution rows with the restatements applied, without writing anything."""
    unchanged = null_safe_anti_join(
        attribution, restatements.selectExpr(*SERIES_DAY_KEYS)
    )
    return unchanged.unionByName(
        latest_restatements(restatements)
        .filter("NOT withdrawn")
        .selectExpr(*ATTRIBUTION)
    )


class RestatedAttribution:
    """A stored attribution table that tracks the restatement applied to each updated or withdrawn key.

    Tracking this makes the result independent of the order in which batches are merged.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(
            spark, f"{folder}/restated_attribution", RESTATEMENTS, SERIES_DAY_KEYS
        )

    def start_from(self, attribution: DataFrame) -> None:
        """Initialize the table with the original attribution rows, unless it already exists."""
        default_columns = alias_exprs(
            restatement_id="bigint(NULL)",
            pulled_at="timestamp(NULL)",
            withdrawn="false",
        )
        self._table.start_from("original", attribution.select("*", *default_columns))

    def merge(self, restatements: DataFrame) -> None:
        """Atomically upsert the restatements that supersede the stored ones. Only the affected keys are written."""
        applied = self._table.read().filter("restatement_id IS NOT NULL")
        applied = applied.selectExpr(*SERIES_DAY_KEYS, f"{PRECEDENCE} AS applied")
        candidates = null_safe_join(
            latest_restatements(restatements), applied, SERIES_DAY_KEYS, "left"
        )
        updates = candidates.filter(f"applied IS NULL OR applied < {PRECEDENCE}")
        self._table.apply(f"merge-{uuid.uuid4().hex}", updates)

    def read(self) -> DataFrame:
        """Return the restated attribution table, excluding withdrawn rows."""
        return self._table.read().filter("NOT withdrawn").selectExpr(*ATTRIBUTION)


def attribution_restatement_merge(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Merge the provider's restatements into the stored attribution table and return the full table."""
    tables = Warehouse.open(spark, source)
    attribution = RestatedAttribution(spark, output_folder(spark, output))
    attribution.start_from(tables["attribution"])
    attribution.merge(tables["attribution_restatements"])
    return attribution.read()
