"""Cleaning raw claims into the typed 15-column clean table.

The steps run as one plan: remove every segment of a claim that has a
negative amount (an anti join on the claim id), drop rows with no physician at
all, write 'Unknown' into blank nominal fields, then type the export columns.
Nothing is deduplicated: repeated rows and second segments are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.functions import (
    blank_to,
    is_blank,
    null_if_export_blank,
    parse_claim_date,
    parse_number,
)
from claimscope.operators.stats import broadcast_if_small
from claimscope.schema import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    EXPORT_COLUMNS,
    LABEL_COLUMNS,
    NUMERIC_COLUMNS,
    PHYSICIAN_COLUMNS,
    UNKNOWN_FILLED_COLUMNS,
    WORKING_COLUMNS,
)
from claimscope.sources.csv import name_export_columns


def keep_claim_columns(df: DataFrame) -> DataFrame:
    """Projects the 22 working columns (and labels, when present)."""
    extra = [c for c in LABEL_COLUMNS if c in df.columns]
    return df.select(*WORKING_COLUMNS, *extra)


def negative_claim_ids(df: DataFrame, key: str = "CLM_ID", cols: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Distinct claim ids (NULL included) with a negative amount on any row."""
    cond = None
    for c in cols:
        term = parse_number(c) < 0
        cond = term if cond is None else (cond | term)
    return df.filter(cond).select(key).distinct()


def drop_negative_claims(df: DataFrame, key: str = "CLM_ID", cols: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Removes every row whose claim id carries a negative amount on any row.

    The match is null-safe (a NULL id matches a NULL id), and the patient's other
    claims stay. Few claims are negative, so their ids are counted and, if few enough, broadcast: no row is shuffled.
    """
    bad = broadcast_if_small(negative_claim_ids(df, key, cols).withColumnRenamed(key, "_neg_key"))
    return df.join(bad, df[key].eqNullSafe(bad["_neg_key"]), "left_anti")


def negative_claim_rows(df: DataFrame, key: str = "CLM_ID", cols: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """The rows that ``drop_negative_claims`` removes, positive segments included."""
    bad = broadcast_if_small(negative_claim_ids(df, key, cols).withColumnRenamed(key, "_neg_key"))
    return df.join(bad, df[key].eqNullSafe(bad["_neg_key"]), "left_semi")


def all_physicians_blank(cols: Sequence[str] = PHYSICIAN_COLUMNS):
    cond = None
    for c in cols:
        cond = is_blank(c) if cond is None else (cond & is_blank(c))
    return cond


def drop_all_blank(df: DataFrame, cols: Sequence[str] = PHYSICIAN_COLUMNS) -> DataFrame:
    """Deletes rows whose attending, operating and other physician are all blank."""
    return df.filter(~all_physicians_blank(cols))


def blank_physician_rows(df: DataFrame, cols: Sequence[str] = PHYSICIAN_COLUMNS) -> DataFrame:
    """The rows that ``drop_all_blank`` deletes."""
    return df.filter(all_physicians_blank(cols))


def fill_blank(df: DataFrame, cols: Sequence[str] = UNKNOWN_FILLED_COLUMNS, value: str = "Unknown") -> DataFrame:
    """Writes ``value`` into blank cells of ``cols``; other text is kept exactly."""
    return df.withColumns({c: blank_to(c, value) for c in cols})


def export_claims(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Projects the 15 export columns and types amounts, stay and dates.

    Labels, when present, and the columns in ``carry`` follow the export columns.
    """
    extra = [c for c in LABEL_COLUMNS if c in df.columns] + list(carry)
    cols = []
    for c in EXPORT_COLUMNS:
        if c in NUMERIC_COLUMNS:
            cols.append(parse_number(c).alias(c))
        elif c in DATE_COLUMNS:
            cols.append(parse_claim_date(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols, *extra)


def fill_null_keys(df: DataFrame, cols: Sequence[str], value: str = "Unknown") -> DataFrame:
    """Fills NULL grouping keys with ``value`` before grouping."""
    return df.na.fill(value, subset=list(cols))


def clean_claims(raw: DataFrame) -> DataFrame:
    """Raw claims to typed clean claims: anti join, physician filter, fill, type."""
    return (
        raw.transform(keep_claim_columns)
        .transform(drop_negative_claims)
        .transform(drop_all_blank)
        .transform(fill_blank)
        .transform(export_claims)
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row reconciling the cleaning: rows in, rows removed by each rule, rows out.

    The negative ids are found once; a single aggregate over the raw rows, tagged
    by a null-safe left join, counts every outcome.
    """
    bad = negative_claim_ids(raw).withColumnRenamed("CLM_ID", "_neg_key").withColumn("_neg", F.lit(True))
    tagged = raw.join(bad, raw["CLM_ID"].eqNullSafe(bad["_neg_key"]), "left")
    is_neg = F.coalesce(F.col("_neg"), F.lit(False))
    is_blank_phys = all_physicians_blank()
    return tagged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_neg).cast("long").alias("negative_claim_rows"),
        F.count_if(~is_neg & is_blank_phys).cast("long").alias("blank_physician_rows"),
        F.count_if(~is_neg & ~is_blank_phys).cast("long").alias("clean_rows"),
        F.count_distinct(F.when(is_neg, F.col("CLM_ID"))).cast("long").alias("negative_claim_ids"),
    )


def type_export(df: DataFrame) -> DataFrame:
    """Types a named client export: 'NULL' and '' are missing, amounts and dates parsed."""
    cols = []
    for c in EXPORT_COLUMNS:
        v = null_if_export_blank(c)
        if c in NUMERIC_COLUMNS:
            cols.append(parse_number(v).alias(c))
        elif c in DATE_COLUMNS:
            cols.append(parse_claim_date(v).alias(c))
        else:
            cols.append(v.alias(c))
    return df.select(*cols)


def typed_export_claims(positional: DataFrame) -> DataFrame:
    """Names the positional columns of a headerless export and types them."""
    return type_export(name_export_columns(positional))
