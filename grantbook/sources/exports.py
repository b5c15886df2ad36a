"""Read and write server catalog exports: one directory per table, in JSON Lines or CSV format.

Binary columns are base64-encoded. CSV files have a header row; an empty field is null and ``""`` is
an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.sources.schemas import CATALOG_TABLES, column_names

RAW_LINE = "raw_line"

_BINARY_COLUMNS = ("sid", "password_hash")
_OPTIONS = {
    "json": {},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
# Spark also reads quoted empty strings as null unless nullValue is set, so use a sentinel that no name can equal.
_READ_OPTIONS = {"json": {}, "csv": {"enforceSchema": "false", "nullValue": "\0"}}
EXPORT_FORMATS = tuple(_OPTIONS)


def write_export(
    df: DataFrame, export_dir: str, table: str, file_format: str = "json"
) -> None:
    """Write one catalog table in the export format."""
    encoded_exprs = [
        (
            f"regexp_replace(base64({column}), '\\\\s', '') AS {column}"
            if column in _BINARY_COLUMNS
            else column
        )
        for column in column_names(CATALOG_TABLES[table])
    ]
    df.selectExpr(*encoded_exprs).write.save(
        f"{export_dir}/{table}", file_format, **_OPTIONS[file_format]
    )


def read_export(
    spark: SparkSession, export_dir: str, table: str, file_format: str = "json"
) -> DataFrame:
    """Read one exported table using its declared schema.

    Malformed records are kept, with their text in :data:`RAW_LINE`. That column is null for valid records.
    """
    schema = CATALOG_TABLES[table]
    raw_df = spark.read.load(
        f"{export_dir}/{table}",
        file_format,
        f"{schema.replace(' binary', ' string')}, {RAW_LINE} string",
        columnNameOfCorruptRecord=RAW_LINE,
        **_OPTIONS[file_format],
        **_READ_OPTIONS[file_format],
    )
    columns = column_names(schema)
    decoded_exprs = {
        column: f"try_to_binary({column}, 'base64')"
        for column in columns
        if column in _BINARY_COLUMNS
    }
    decode_failed = " OR ".join(
        f"({column} IS NOT NULL AND {expr} IS NULL)"
        for column, expr in decoded_exprs.items()
    )
    return raw_df.selectExpr(
        *(f"{decoded_exprs.get(column, column)} AS {column}" for column in columns),
        f"coalesce({RAW_LINE}, if({decode_failed or 'false'}, to_json(struct(*)), NULL)) AS {RAW_LINE}",
    )
