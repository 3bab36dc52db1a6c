"""Lossless reading and writing of CSV snapshots.

The dialect is RFC 4180: quotes are escaped by doubling and fields may span lines. Null is an empty field and the
empty string is ``""``, so no sentinel value such as ``NULL`` or ``nan`` is reserved.
"""

import csv
import uuid

from pyspark.sql import DataFrame, SparkSession

from recoup.functions import alias_exprs
from recoup.functions.amounts import MONEY_TYPE, cast_money
from recoup.sources.files import escape_glob
from recoup.sources.schemas import (
    Schema,
    SchemaError,
    to_ddl,
    match_columns,
    quote_identifier,
)
from recoup.sources.staging import Staging

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so file size determines read parallelism.
ROWS_PER_FILE = 250_000

# The fastest compression level already gives most of the size reduction. Readers detect gzip by file extension.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Parse monetary amounts with extra scale, because the CSV parser silently rounds excess decimal places.
UNROUNDED_MONEY_TYPE = "DECIMAL(24, 10)"


def stage_csv(
    frame: DataFrame, folder: str, name: str, staging: Staging, compress: bool = False
) -> None:
    """Write ``frame`` to the staging area, to be published as the CSV directory ``name`` when ``staging`` commits."""
    frame.write.options(
        **CSV_OPTIONS,
        **(GZIP_OPTIONS if compress else {}),
        lineSep="\n",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(staged_path := staging.path(name))
    staging.replace(f"{folder}/{name}", staged_path)


def write_csv(frame: DataFrame, folder: str, name: str, compress: bool = False) -> str:
    """Publish ``frame`` as the CSV directory ``name`` and return its path. Files are gzipped if ``compress`` is set.

    The previous version stays in place until the new one is complete, so ``frame`` can safely read from it.
    """
    with Staging(frame.sparkSession, folder) as staging:
        stage_csv(frame, folder, name, staging, compress)
    return f"{folder}/{name}"


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the schema's columns from a CSV directory, regardless of header case and column order.

    A missing column raises immediately. A value of the wrong type, or a file whose header differs from the
    first file's, raises only when the data is scanned.
    """
    first_line = spark.read.text(escape_glob(path), lineSep="\n").first()
    if first_line is None:
        raise SchemaError(f"{path} has no header")
    header = next(csv.reader([first_line.value]))
    source_names = match_columns(header, schema, path)
    parse_types = {
        name: UNROUNDED_MONEY_TYPE if dtype == MONEY_TYPE else dtype
        for name, dtype in schema.items()
    }
    file_schema = {name: parse_types.get(name.lower(), "STRING") for name in header}
    raw_df = spark.read.options(
        **CSV_OPTIONS,
        lineSep="\r\n" if first_line.value.endswith("\r") else "\n",
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        dateFormat="yyyy-MM-dd",
        enableDateTimeParsingFallback=False,
        # Empty fields are parsed as this sentinel and then converted to null. Spark's default, the empty
        # string, would also convert quoted empty strings to null.
        nullValue=uuid.uuid4().hex,
    ).csv(escape_glob(path), schema=to_ddl(file_schema))
    column_exprs = {name: quote_identifier(source_names[name]) for name in schema}
    return raw_df.select(
        *alias_exprs(
            **{
                c: _cast_money_strict(v) if schema[c] == MONEY_TYPE else v
                for c, v in column_exprs.items()
            }
        )
    )


def _cast_money_strict(amount: str) -> str:
    error_expr = f"raise_error(concat('an amount has more than four decimal places: ', string({amount})))"
    return f"IF({amount} != {cast_money(amount)}, {error_expr}, {cast_money(amount)})"
