"""Sanity and data-quality counts on raw claims, computed in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.functions import is_blank, parse_number
from claimscope.schema import AMOUNT_COLUMNS, NUMERIC_COLUMNS

PROFILE_COLUMNS = [
    "TotalRows",
    "Negative_CLM_PMT_AMT",
    "Negative_NCH_PRMRY_PYR_CLM_PD_AMT",
    "Bad_CLM_PMT_AMT",
    "Bad_NCH_PRMRY_PYR_CLM_PD_AMT",
    "Bad_CLM_UTLZTN_DAY_CNT",
]


def row_count_expr() -> Column:
    return F.count(F.lit(1)).alias("TotalRows")


def negative_count_exprs(cols: Sequence[str] = AMOUNT_COLUMNS) -> list[Column]:
    """``Negative_<col>``: rows whose value parses to a number below zero."""
    return [F.count_if(parse_number(c) < 0).cast("long").alias(f"Negative_{c}") for c in cols]


def unparseable_count_exprs(cols: Sequence[str] = NUMERIC_COLUMNS) -> list[Column]:
    """``Bad_<col>``: rows whose value is not blank and does not parse as a number."""
    return [
        F.count_if(~is_blank(c) & parse_number(c).isNull()).cast("long").alias(f"Bad_{c}")
        for c in cols
    ]


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(row_count_expr())


def negative_counts(df: DataFrame, cols: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    return df.agg(*negative_count_exprs(cols))


def unparseable_counts(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    return df.agg(*unparseable_count_exprs(cols))


def quality_profile(raw: DataFrame) -> DataFrame:
    """All six profile counts in one aggregate, so the raw table is scanned once."""
    return raw.agg(row_count_expr(), *negative_count_exprs(), *unparseable_count_exprs())
