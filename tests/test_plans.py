"""Plan shape: no single-partition step over claim rows, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from claimscope.operators import ecod, features, quality
from claimscope.operators.cleaning import clean_claims
from claimscope.operators.model_inputs import add_model_inputs
from claimscope.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(text: str) -> None:
    assert "SinglePartition" not in text
    assert "BatchEvalPython" not in text


def test_feature_plan_has_no_single_partition_step(spark, sf0001):
    claims = read_table(spark, sf0001, "synthetic_claims")
    assert_scalable(plan_text(features.claim_features(claims)))


def test_features_read_the_claims_once_beyond_the_broadcast_bound(spark, sf0001):
    claims = read_table(spark, sf0001, "synthetic_claims")
    shuffled = features.claim_features(claims, max_broadcast_rows=0)
    leaves = shuffled._jdf.queryExecution().withCachedData().collectLeaves()
    names = [leaves.apply(i).nodeName() for i in range(leaves.size())]
    # The lookup tables are cached; the DRG statistics, one row per DRG, are cached and broadcast.
    assert len([n for n in names if n != "InMemoryRelation"]) == 1, names
    wide = features.claim_features(claims)
    assert shuffled.count() == wide.count()
    assert rounded(shuffled).exceptAll(rounded(wide)).isEmpty()


def test_features_shuffle_no_column_that_they_do_not_keep(spark, sf0001):
    claims = read_table(spark, sf0001, "synthetic_claims")
    text = plan_text(features.claim_features(claims, max_broadcast_rows=0))
    rows = text[: text.index("InMemoryRelation")]  # the part above the lookup tables
    assert "CLM_ID" in rows and "OT_PHYSN_NPI" not in text and "ICD9_PRCDR_CD_1" not in text


def test_no_shuffle_moves_the_scores_that_follow_from_a_row_and_its_drg(spark, sf0001):
    claims = read_table(spark, sf0001, "synthetic_claims")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(features.claim_features(claims, max_broadcast_rows=0))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = text[text.index("SortMergeJoin"):]
    for score in ("payment_zscore_in_drg", "los_zscore_in_drg", "payment_per_los"):
        assert score in text and score not in shuffled


def test_a_missing_drg_is_not_the_group_that_reads_unknown(spark):
    """Made-up claims: three of the group 'Unknown', one without a DRG."""
    claims = spark.createDataFrame([("a", "Unknown", 1.0), ("b", "Unknown", 2.0), ("c", "Unknown", 3.0), ("d", None, 9.0)], "CLM_ID string, CLM_DRG_CD string, CLM_PMT_AMT double").selectExpr(
        "*", "CLM_ID AS DESYNPUF_ID", "'p' AS PRVDR_NUM", "DATE'2010-01-01' AS CLM_FROM_DT", "'1' AS AT_PHYSN_NPI", "'2' AS OP_PHYSN_NPI",
        "'4019' AS ICD9_DGNS_CD_1", "2D AS CLM_UTLZTN_DAY_CNT")
    for bound in (0, 100):
        found = {r.CLM_ID: (r.CLM_DRG_CD, r.payment_zscore_in_drg) for r in features.claim_features(claims, max_broadcast_rows=bound).collect()}
        assert found == {"a": ("Unknown", -1.0), "b": ("Unknown", 0.0), "c": ("Unknown", 1.0), "d": ("Unknown", 0.0)}


def test_claims_alone_in_their_group_need_no_lookup(spark):
    """Made-up claims of one physician pair: two share a provider's day, two are duplicates, forty are alone in every group."""
    from claimscope.operators.stats import release_persisted

    rows = [(f"{i}", f"patient {i}", f"provider {i}", f"2010-01-{i % 28 + 1:02d}") for i in range(40)]
    rows += [("a", "p", "busy", "2010-02-01"), ("b", "q", "busy", "2010-02-01"), ("c", "twice", "x", "2010-03-01"), ("d", "twice", "y", "2010-03-06")]
    rows += [(None, "r", "no id", "2010-04-01"), ("e", "s", None, "2010-04-01"), ("f", "t", "no day", None)]
    claims = spark.createDataFrame(rows, "CLM_ID string, DESYNPUF_ID string, PRVDR_NUM string, day string").selectExpr(
        "*", "cast(day AS date) AS CLM_FROM_DT", "'1' AS AT_PHYSN_NPI", "'2' AS OP_PHYSN_NPI", "'100' AS CLM_DRG_CD", "'4019' AS ICD9_DGNS_CD_1",
        "1000D AS CLM_PMT_AMT", "2D AS CLM_UTLZTN_DAY_CNT")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = features.claim_features(claims, max_broadcast_rows=5)
        assert "SortMergeJoin" not in plan_text(found)
        got = {r.DESYNPUF_ID + (r.CLM_ID or ""): (r.provider_daily_claim_ct, r.patient_dx_drg_dup_ct) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        release_persisted()
    others = {"pa": (2, 0), "qb": (2, 0), "twicec": (1, 1), "twiced": (1, 1), "r": (0, 0), "se": (None, 0), "tf": (None, 0)}
    assert got == {f"patient {i}{i}": (1, 0) for i in range(40)} | others


def rounded(df):
    """Means summed in another order differ in their last digits."""
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else c for c, t in df.dtypes])


def test_cleaning_plan(spark, sf0001):
    raw = read_table(spark, sf0001, "inpatient_claims")
    assert_scalable(plan_text(clean_claims(raw)))


def test_profile_reads_only_the_amount_columns(spark, sf0001):
    raw = read_table(spark, sf0001, "inpatient_claims")
    text = plan_text(quality.quality_profile(raw))
    read = text[text.index("ReadSchema"):].split("\n")[0]
    assert "CLM_PMT_AMT" in read and "DESYNPUF_ID" not in read and "AT_PHYSN_NPI" not in read


def test_ecod_plan_has_no_single_partition_step(spark, sf0001):
    claims = read_table(spark, sf0001, "synthetic_claims")
    feats = features.claim_features(claims).withColumn("_row_id", F.monotonically_increasing_id())
    inputs = add_model_inputs(feats)
    assert_scalable(plan_text(ecod.ecod_scores(inputs, max(inputs.count(), 1))))


def test_data_folder_comes_from_the_environment(sf0001):
    assert os.path.isdir(sf0001)


def test_rows_are_not_shuffled_to_find_negative_claims(spark):
    from claimscope.operators.cleaning import negative_claim_rows
    from claimscope.operators.stats import release_persisted

    rows = spark.range(100).selectExpr("cast(id AS string) AS CLM_ID", "cast(id - 1 AS string) AS CLM_PMT_AMT", "'' AS NCH_PRMRY_PYR_CLM_PD_AMT")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = negative_claim_rows(rows)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert [r.CLM_ID for r in found.collect()] == ["0"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        release_persisted()
