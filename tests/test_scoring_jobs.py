"""Jobs built on the detectors' votes, with detectors whose votes follow from the claim id, and the approximate summaries.

Everything but the detectors runs as in production, so the expected rows can be worked out from the input tables alone.
"""

from __future__ import annotations

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

from claimscope.plans import raw_claims
from claimscope.plans.oracle import reference_sql
from claimscope.schema import MODELS
from tests.compare import duckdb_rows


def flags(claim: str | None) -> list[int]:
    number = zlib.crc32((claim or "").encode())
    return [int(number % (i + 2) == 0) for i in range(4)]


def votes(claim: str | None) -> int:
    return sum(flags(claim))


def id_detectors(features, run, *_):
    """Stands in for the fits: model i flags every (i + 2)-th checksum."""
    number = F.crc32(F.coalesce("CLM_ID", F.lit("")).cast("binary"))
    flag = [(number % (i + 2) == 0).cast("int") for i in range(4)]
    scored = features
    for m, f in zip(MODELS, flag):
        scored = scored.withColumn(f"{m}_score", number.cast("double")).withColumn(f"{m}_is_fraud", f)
    return scored.withColumn("model_agreement_count", sum(flag[1:], flag[0]))


def table(data_dir: str, name: str) -> list[dict]:
    found = duckdb.sql(f"SELECT * FROM '{data_dir}/{name}.parquet'")
    return [dict(zip(found.columns, r)) for r in found.fetchall()]


def clean_rows(data_dir: str) -> list[dict]:
    names, rows = duckdb_rows(data_dir, reference_sql()["clean_claims_export"])
    return [dict(zip(names, r)) for r in rows]


def test_approximate_counts_are_close(spark, sf0001):
    for approximate, exact, key, count in (
            (raw_claims.approx_diagnosis_patient_frequency, "diagnosis_patient_frequency", "ICD9_DGNS_CD_1", "patient_frequency"),
            (raw_claims.approx_provider_claim_counts, "provider_claim_counts", "PRVDR_NUM", "claim_count")):
        names, rows = duckdb_rows(sf0001, reference_sql()[exact])
        expected = {r[names.index(key)]: r[names.index(count)] for r in rows}
        found = {r[key]: r[count] for r in approximate(spark, sf0001).collect()}
        assert set(found) == set(expected)
        assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in expected.items())


def test_approximate_quartiles_are_close(spark, sf0001):
    payments = sorted(c["CLM_PMT_AMT"] for c in clean_rows(sf0001) if c["CLM_PMT_AMT"] is not None)
    row = raw_claims.approx_payment_quartile_edges(spark, sf0001).first()
    edges = [v for v in row if isinstance(v, float)]
    assert len(edges) == 3
    for share, edge in zip((0.25, 0.5, 0.75), edges):
        below, upto = sum(p < edge for p in payments), sum(p <= edge for p in payments)
        assert below - 2 <= share * len(payments) <= upto + 2
