"""CSV input and output for the claim tables and the stage files.

CSV is read as text and typed explicitly: codes such as DRG '000' keep their
leading zeros, and a schema never binds columns by position by accident.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.functions import parse_claim_date, parse_number
from claimscope.schema import EXPORT_COLUMNS
from claimscope.sources.csv_records import csv_records, open_after

#: How records are written and read: quotes are doubled inside quoted values, which may hold line breaks.
QUOTING = {"escape": '"', "multiLine": "true"}
#: Stands for an empty cell without quotes; one with quotes is an empty text.
NO_VALUE = {"nullValue": "\x00"}
#: Types that a column of text is given if all its values fit, the first that does.
INFERRED = ("int", "bigint", "double", "boolean", "date", "timestamp")


def header_of(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """The first line of the first file, and the column names in it. Raises ``ValueError`` if there is none or if a name holds a line break."""
    first = spark.read.option("lineSep", "\n").text(path).where(F.col("_metadata.file_block_start") == 0).first()
    if first is None:
        raise ValueError(f"{path} has no header row")
    line = first.value.removesuffix("\r")
    if open_after(line, False):
        raise ValueError(f"a column name in {path} holds a line break")
    return line, next(csv.reader([line.removeprefix("\ufeff")]))


def read_csv_text(spark: SparkSession, path: str, names: Sequence[str] | None = None) -> DataFrame:
    """Reads CSV files as text columns, each file by as many tasks as it has splits.

    Without ``names``, the first line of every file is its header; all files must have the same one. Values keep their spaces, case and line
    breaks; an empty cell without quotes is NULL. Missing cells at a record's end are NULL.
    """
    records = csv_records(spark, path)
    if names is None:
        header, names = header_of(spark, path)
        other = F.raise_error(F.concat(F.col("file"), F.lit(" has another header than the first file")))
        leads = F.col("first") & F.when(F.rtrim("record", F.lit("\r")) == F.lit(header), True).otherwise(other.cast("boolean"))
        records = records.where(~leads)
    places = ", ".join(f"c{i} string" for i in range(len(names)))
    cells = F.from_csv(F.regexp_replace("record", "\\r\\z", ""), places, {**QUOTING, **NO_VALUE})
    return records.select(cells.alias("cells")).select(*[F.col(f"cells.c{i}").alias(n) for i, n in enumerate(names)])


def read_claims_csv(spark: SparkSession, path: str, numeric=(), dates=("CLM_FROM_DT", "CLM_THRU_DT"), needed: Sequence[str] = ()) -> DataFrame:
    """Reads a claims CSV with a header, keeping codes as text.

    Columns in ``numeric`` become doubles (NULL when they do not parse) and the
    columns in ``dates`` become dates; the text ``NULL`` reads as missing.
    Columns are selected by their header names; one of ``needed`` that is missing raises ``ValueError``.
    """
    df = read_csv_text(spark, path)
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    cols = []
    for c in df.columns:
        text = F.nullif(F.col(c), F.lit("NULL"))
        if c in dates:
            text = parse_claim_date(text)
        elif c in numeric:
            text = parse_number(text)
        cols.append(text.alias(c))
    return df.select(*cols)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Reads a stage's CSV with a header; a column gets the first of ``INFERRED`` that fits all its values, else it stays text."""
    df = read_csv_text(spark, path)
    fits = [F.bool_and(F.col(c).try_cast(t).isNotNull() | F.col(c).isNull()).alias(f"{i}_{t}") for i, c in enumerate(df.columns) for t in INFERRED]
    known = df.agg(*fits, *[F.count(c).alias(f"n{i}") for i, c in enumerate(df.columns)]).first()
    kinds = [next((t for t in INFERRED if known[f"n{i}"] and known[f"{i}_{t}"]), "string") for i in range(len(df.columns))]
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in zip(df.columns, kinds)])


def name_export_columns(df: DataFrame) -> DataFrame:
    """Gives the 15 positional columns of a headerless export their names.

    Raises ``ValueError`` unless the input has exactly 15 columns.
    """
    if len(df.columns) != len(EXPORT_COLUMNS):
        raise ValueError(
            f"a claims export has {len(EXPORT_COLUMNS)} columns, this input has {len(df.columns)}"
        )
    return df.select(*[F.col(src).alias(dst) for src, dst in zip(df.columns, EXPORT_COLUMNS)])


def read_headerless_export(spark: SparkSession, path: str) -> DataFrame:
    """Reads a headerless 15-column CSV export with every column as text."""
    first = spark.read.options(header=False, **QUOTING).csv(path)
    if len(first.columns) != len(EXPORT_COLUMNS):
        return name_export_columns(first)
    return read_csv_text(spark, path, EXPORT_COLUMNS)


def write_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as CSV with a header row at the new path ``path`` (an existing path is not replaced).

    Text is kept exactly: spaces at both ends stay, and values with commas,
    quotes or line breaks are quoted.
    """
    exact = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
    df.write.mode("errorifexists").options(header=True, **exact).csv(path)
