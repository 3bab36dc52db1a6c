"""Schema definitions and validation for the source and output tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, IntegralType, TimestampNTZType

from recoup.functions.amounts import MONEY_TYPE, decimal_scale
from recoup.functions.labels import MEASURE_LABELS

# Maps column names to Spark SQL types, in column order.
Schema = Mapping[str, str]

# The attribution provider's revenue measures, each cumulative through the row's day.
REVENUE_MEASURES = ("rev_app_open", "rev_ads", "rev_store", "rev_purchase", "rev_coins")

INSTALLS = {
    "install_pk": "BIGINT",
    "install_date": "DATE",
    "app_name": "STRING",
    "platform": "STRING",
    "country_code": "STRING",
    "source": "STRING",
}
USER_REVENUE = {
    "install_pk": "BIGINT",
    "date": "DATE",
    "revenue": MONEY_TYPE,
    "loaded_at": "TIMESTAMP",
}
ATTRIBUTION = {
    "date": "DATE",
    "app": "STRING",
    "platform": "STRING",
    "geo": "STRING",
    "pid": "STRING",
    "c": "STRING",
    "day": "INT",
    "users": "BIGINT",
    "cost": MONEY_TYPE,
    **dict.fromkeys(REVENUE_MEASURES, MONEY_TYPE),
}
RESTATEMENTS = {
    "restatement_id": "BIGINT",
    "pulled_at": "TIMESTAMP",
    "withdrawn": "BOOLEAN",
    **ATTRIBUTION,
}
ORGANIC_DOWNLOADS = {
    "date": "DATE",
    "app_name": "STRING",
    "platform": "STRING",
    "country_code": "STRING",
    "downloads": "BIGINT",
    "revenue_7": MONEY_TYPE,
}

# The six input tables of the report.
REPORT_INPUTS: Mapping[str, Schema] = {
    "installs": INSTALLS,
    "user_revenue": USER_REVENUE,
    "attribution": ATTRIBUTION,
    "country_tier": {"country_code": "STRING", "tier": "STRING"},
    "campaign_type": {
        "campaign": "STRING",
        "source": "STRING",
        "campaign_type": "STRING",
    },
    "network_groups": {
        "campaign": "STRING",
        "source": "STRING",
        "network_group": "STRING",
    },
}
SOURCE_TABLES: Mapping[str, Schema] = {
    **REPORT_INPUTS,
    "attribution_restatements": RESTATEMENTS,
    "attribution_horizon": ATTRIBUTION,
    "organic_downloads": ORGANIC_DOWNLOADS,
    "install_arrivals": {"install_pk": "BIGINT", "loaded_at": "TIMESTAMP"},
}

COHORT_COLUMNS = {
    "install_date": "DATE",
    "app_name": "STRING",
    "platform": "STRING",
    "tier": "STRING",
}
BUY_COLUMNS = {**COHORT_COLUMNS, "source": "STRING", "campaign": "STRING"}
CAMPAIGN_COHORT_COLUMNS = {
    **BUY_COLUMNS,
    "campaign_type": "STRING",
    "network_group": "STRING",
    "cost": MONEY_TYPE,
    "installs": "BIGINT",
}
REPORT = {
    **CAMPAIGN_COHORT_COLUMNS,
    "day": "INT",
    **dict.fromkeys(MEASURE_LABELS, "DOUBLE"),
    "upload_date": "DATE",
}
LOAD_AUDIT = {
    "attempt": "INT",
    "upload_date": "DATE",
    "status": "STRING",
    "stored_rows": "BIGINT",
    "stored_cost": MONEY_TYPE,
    "error": "STRING",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing, duplicated, or cannot be cast without data loss."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .limit(0)
        .selectExpr(
            *(f"CAST(NULL AS {t}) AS {quote_identifier(c)}" for c, t in schema.items())
        )
    )


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns in order, without validation. Intended for internally built DataFrames."""
    return df.selectExpr(
        *(
            f"CAST({quote_identifier(name)} AS {dtype}) AS {quote_identifier(name)}"
            for name, dtype in schema.items()
        )
    )


def match_columns(
    actual_columns: Iterable[str], expected_columns: Iterable[str], table_name: str
) -> dict[str, str]:
    """Map each expected column name to its case-insensitive match in ``actual_columns``."""
    matches_by_name: dict[str, list[str]] = {name: [] for name in expected_columns}
    for name in actual_columns:
        matches_by_name.get(name.lower(), []).append(name)
    if missing := [name for name, matches in matches_by_name.items() if not matches]:
        raise SchemaError(f"{table_name} lacks the columns {missing}")
    if duplicates := [
        name for name, matches in matches_by_name.items() if len(matches) > 1
    ]:
        raise SchemaError(f"{table_name} repeats the columns {duplicates}")
    return {name: matches[0] for name, matches in matches_by_name.items()}


def conform_to_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Validate ``df`` against a schema and return the declared columns, with lowercase names and declared types."""
    source_types = {field.name: field.dataType for field in df.schema}
    source_names = match_columns(df.columns, schema, table_name)
    select_exprs = []
    for name, target_type in schema.items():
        source_type = source_types[source_names[name]]
        if not (
            cast_expr := _get_lossless_conversion(
                quote_identifier(source_names[name]), source_type, target_type
            )
        ):
            raise SchemaError(
                f"{table_name}.{name} is {source_type.simpleString()}, expected {target_type.lower()}"
            )
        select_exprs.append(f"{cast_expr} AS {quote_identifier(name)}")
    return df.selectExpr(*select_exprs)


def _get_lossless_conversion(
    column: str, source_type: DataType, target_type: str
) -> str | None:
    """Return a SQL expression that converts ``column`` to ``target_type``, or None if the types are incompatible.

    Sources report exact numeric types differently, so any precision is accepted. Timestamps without a time zone are
    interpreted as UTC.
    """
    if isinstance(source_type, TimestampNTZType) and target_type == "TIMESTAMP":
        return f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {column}))"
    if isinstance(source_type, (IntegralType, DecimalType)):
        scale = source_type.scale if isinstance(source_type, DecimalType) else 0
        is_lossless = scale <= (
            0 if target_type in ("INT", "BIGINT") else decimal_scale(target_type, -1)
        )
    else:
        is_lossless = source_type.typeName() == target_type.lower()
    return f"CAST({column} AS {target_type})" if is_lossless else None
