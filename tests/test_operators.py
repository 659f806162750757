"""Edge cases of each operator on small rows built by the tests, including odd values."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscope.operators import cleaning, features, quality
from claimscope.operators.clustering import large_clusters
from claimscope.operators.model_inputs import add_model_inputs, add_standardized, input_scaling
from claimscope.operators.physician_groups import physician_groups
from claimscope.operators.stats import exact_percentiles, flag_by_contamination
from claimscope.schema import RAW_COLUMNS, CLEAN_SCHEMA
from claimscope.sources.tables import new_run_dir

D = datetime.date


def raw_rows(spark, rows):
    """Raw claim rows given as dicts; unspecified columns are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in RAW_COLUMNS))


def clean_rows(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in CLEAN_SCHEMA.fields) for r in rows], CLEAN_SCHEMA)


def test_unparseable_counts_ignore_blanks_and_count_nan(spark):
    df = raw_rows(spark, [{"CLM_PMT_AMT": v} for v in ["12", "", " ", None, "abc", "NaN"]])
    assert quality.unparseable_counts(df, ["CLM_PMT_AMT"]).first()[0] == 2


def test_number_parsing_accepts_padding_and_rejects_text(spark):
    vals = [" 4000.00 ", "1d", "Infinity", "1,250.00", "$4500", "4500.00.00", "-0", ".5", "1e3", "-2"]
    df = raw_rows(spark, [{"CLM_PMT_AMT": v} for v in vals])
    prof = quality.quality_profile(df).first()
    assert prof["Bad_CLM_PMT_AMT"] == 5
    assert prof["Negative_CLM_PMT_AMT"] == 1  # -0 is not below zero


def test_negative_segment_removes_whole_claim_only(spark):
    df = raw_rows(spark, [
        {"CLM_ID": "1", "DESYNPUF_ID": "P", "CLM_PMT_AMT": "100", "AT_PHYSN_NPI": "A"},
        {"CLM_ID": "1", "DESYNPUF_ID": "P", "CLM_PMT_AMT": "-5", "AT_PHYSN_NPI": "A"},
        {"CLM_ID": "2", "DESYNPUF_ID": "P", "CLM_PMT_AMT": "100", "AT_PHYSN_NPI": "A"},
    ])
    kept = cleaning.drop_negative_claims(df).select("CLM_ID").collect()
    assert [r[0] for r in kept] == ["2"]


def test_null_claim_id_matches_null_claim_id(spark):
    df = raw_rows(spark, [
        {"CLM_ID": None, "CLM_PMT_AMT": "-1", "AT_PHYSN_NPI": "A"},
        {"CLM_ID": None, "CLM_PMT_AMT": "10", "AT_PHYSN_NPI": "A"},
        {"CLM_ID": "3", "NCH_PRMRY_PYR_CLM_PD_AMT": "abc", "AT_PHYSN_NPI": "A"},
    ])
    assert cleaning.drop_negative_claims(df).count() == 1
    audit = cleaning.cleaning_audit(df).first()
    assert (audit["negative_claim_rows"], audit["negative_claim_ids"], audit["clean_rows"]) == (2, 0, 1)


def test_blank_physicians_dropped_then_filled(spark):
    df = raw_rows(spark, [
        {"CLM_ID": "1", "AT_PHYSN_NPI": "", "OP_PHYSN_NPI": None, "OT_PHYSN_NPI": " "},
        {"CLM_ID": "2", "AT_PHYSN_NPI": "", "OP_PHYSN_NPI": "", "OT_PHYSN_NPI": "X"},
        {"CLM_ID": "3", "AT_PHYSN_NPI": " ", "OP_PHYSN_NPI": None, "OT_PHYSN_NPI": None},
    ])
    out = cleaning.clean_claims(df).orderBy("CLM_ID").collect()
    assert [r["CLM_ID"] for r in out] == ["2", "3"]
    assert (out[0]["AT_PHYSN_NPI"], out[0]["OP_PHYSN_NPI"], out[0]["OT_PHYSN_NPI"]) == ("Unknown", "Unknown", "X")
    assert out[1]["AT_PHYSN_NPI"] == " "  # a non-breaking space is not blank


def test_dates_and_amounts_are_typed(spark):
    df = raw_rows(spark, [
        {"CLM_ID": str(i), "AT_PHYSN_NPI": "A", "CLM_FROM_DT": d, "CLM_PMT_AMT": "11800", "CLM_UTLZTN_DAY_CNT": s}
        for i, (d, s) in enumerate([("20080105", "3"), ("2008-01-05", "2 days"), ("2009-02-30", ""), ("0", "1.5")])
    ])
    out = {r["CLM_ID"]: r for r in cleaning.clean_claims(df).collect()}
    assert out["0"]["CLM_FROM_DT"] == D(2008, 1, 5) and out["1"]["CLM_FROM_DT"] == D(2008, 1, 5)
    assert out["2"]["CLM_FROM_DT"] is None and out["3"]["CLM_FROM_DT"] is None
    assert [out[k]["CLM_UTLZTN_DAY_CNT"] for k in "0123"] == [3.0, None, None, 1.5]


def test_export_typing_rejects_wrong_width(spark):
    df = spark.createDataFrame([("a", "b")], "_c0 string, _c1 string")
    with pytest.raises(ValueError):
        cleaning.typed_export_claims(df)


def test_payment_zscore_cases(spark):
    rows = [{"CLM_ID": f"a{i}", "CLM_DRG_CD": "1", "CLM_PMT_AMT": v} for i, v in enumerate([1.0, 2.0, 3.0, 10.0])]
    rows += [{"CLM_ID": "b", "CLM_DRG_CD": "2", "CLM_PMT_AMT": 5.0}]
    rows += [{"CLM_ID": f"c{i}", "CLM_DRG_CD": "3", "CLM_PMT_AMT": 7.0} for i in range(3)]
    rows += [{"CLM_ID": "d", "CLM_DRG_CD": None, "CLM_PMT_AMT": 9.0}, {"CLM_ID": "e", "CLM_DRG_CD": "1", "CLM_PMT_AMT": None}]
    out = {r["CLM_ID"]: r["payment_zscore_in_drg"] for r in features.add_drg_zscores(clean_rows(spark, rows)).collect()}
    assert out["a3"] == pytest.approx(1.469694, abs=1e-6)
    assert out["b"] == 0 and out["c0"] == 0 and out["d"] == 0 and out["e"] == 0


def test_groups_without_payment_peers_keep_their_stay_score(spark, sf0001):
    claims = spark.read.parquet(f"{sf0001}/synthetic_claims.parquet")
    usual = {r["CLM_ID"]: r for r in features.claim_features(claims).collect()}
    moved = 0
    for r in features.claim_features(claims, no_payment_peers=["000"]).collect():
        before = usual[r["CLM_ID"]]
        unassigned = r["CLM_DRG_CD"] == "000"
        assert r["payment_zscore_in_drg"] == pytest.approx(0 if unassigned else before["payment_zscore_in_drg"])
        assert r["los_zscore_in_drg"] == pytest.approx(before["los_zscore_in_drg"])
        moved += unassigned and before["payment_zscore_in_drg"] != 0
    assert moved


def test_velocity_outlier_is_judged_by_the_providers_own_days(spark):
    days = [("p", datetime.date(2008, 1, 1) + datetime.timedelta(d), 1) for d in range(20)]
    days += [("p", datetime.date(2008, 3, 1), 9), ("q", datetime.date(2008, 3, 1), 50), ("r", datetime.date(2008, 3, 1), 2), ("r", datetime.date(2008, 3, 2), 2)]
    rows = [(p, day, f"{p}{day}{i}") for p, day, n in days for i in range(n)] + [("q", None, "x"), (None, datetime.date(2008, 3, 1), "y")]
    (found,) = features.provider_velocity_outliers(spark.createDataFrame(rows, "PRVDR_NUM string, CLM_FROM_DT date, CLM_ID string")).collect()
    counts = [1] * 20 + [9]
    assert (found["PRVDR_NUM"], found["claim_ct"]) == ("p", 9)
    assert found["velocity_zscore"] == pytest.approx((9 - np.mean(counts)) / np.std(counts, ddof=1))


def test_physician_groups_follow_chains_of_claims(spark):
    chain = [(f"c{i:02}", f"c{i + 1:02}") for i in range(30)]
    rows = [*chain, ("b", "a"), ("a", "b"), ("a", "a"), ("z", "Unknown"), ("z", ""), (None, "z"), ("hub", "spoke1"), ("spoke2", "hub")]
    claims = spark.createDataFrame(rows, "AT_PHYSN_NPI string, OP_PHYSN_NPI string")
    found = {r[0]: tuple(r)[1:] for r in physician_groups(claims, new_run_dir(spark, "physician-groups")).collect()}
    expected = {f"c{i:02}": ("c00", 31, 30) for i in range(31)} | {k: ("a", 2, 2) for k in "ab"}
    assert found == expected | {k: ("hub", 3, 2) for k in ("hub", "spoke1", "spoke2")}


def test_payment_per_los(spark):
    df = clean_rows(spark, [{"CLM_PMT_AMT": 900.0, "CLM_UTLZTN_DAY_CNT": s} for s in (0.0, 3.0, None)])
    got = [r[0] for r in df.select(features.payment_per_los_expr()).collect()]
    assert got == [900.0, 300.0, None]


def test_provider_daily_count(spark):
    d = D(2008, 1, 1)
    df = clean_rows(spark, [{"CLM_ID": str(i), "PRVDR_NUM": "P", "CLM_FROM_DT": x} for i, x in enumerate([d, d, None])])
    got = {r["CLM_ID"]: r["provider_daily_claim_ct"] for r in features.add_provider_daily_claim_ct(df).collect()}
    assert got == {"0": 2, "1": 2, "2": None}


def test_pair_concentration(spark):
    pairs = [("A", "B"), ("A", "B"), ("A", "C"), ("A", "A"), ("D", "C")]
    df = clean_rows(spark, [{"CLM_ID": str(i), "AT_PHYSN_NPI": a, "OP_PHYSN_NPI": o} for i, (a, o) in enumerate(pairs)])
    got = {r["CLM_ID"]: r["physician_pair_concentration"] for r in features.add_physician_features(df).collect()}
    assert [got[str(i)] for i in range(5)] == [1.0, 1.0, 0.5, 0.0, 1.0]


def test_duplicate_window(spark):
    dates = [D(2008, 1, 1), D(2008, 1, 6), D(2008, 1, 7), None, None]
    df = clean_rows(spark, [
        {"CLM_ID": str(i), "DESYNPUF_ID": "P", "ICD9_DGNS_CD_1": "X", "CLM_DRG_CD": "1", "CLM_FROM_DT": d}
        for i, d in enumerate(dates)
    ])
    got = {r["CLM_ID"]: r["patient_dx_drg_dup_ct"] for r in features.add_duplicate_count(df).collect()}
    assert [got[str(i)] for i in range(5)] == [1, 2, 1, 0, 0]


def test_hot_key_duplicates_are_counted_per_day(spark):
    # One patient key holding most rows: every claim on the same day has all the others as partners.
    rows = [{"CLM_ID": str(i), "DESYNPUF_ID": "HOT", "ICD9_DGNS_CD_1": "X", "CLM_DRG_CD": "1", "CLM_FROM_DT": D(2009, 5, 1)}
            for i in range(300)]
    rows += [{"CLM_ID": "x", "DESYNPUF_ID": "Q", "ICD9_DGNS_CD_1": "X", "CLM_DRG_CD": "1", "CLM_FROM_DT": D(2009, 5, 1)}]
    got = {r["CLM_ID"]: r["patient_dx_drg_dup_ct"] for r in features.add_duplicate_count(clean_rows(spark, rows)).collect()}
    assert got["0"] == 299 and got["x"] == 0


def test_scaling_uses_population_deviation(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "payment_zscore_in_drg double")
    for c in ["los_zscore_in_drg", "payment_per_los", "provider_daily_claim_ct", "same_at_op_physician",
              "physician_pair_concentration", "patient_dx_drg_dup_ct"]:
        df = df.withColumn(c, F.lit(1.0))
    row = input_scaling(add_model_inputs(df)).first()
    assert (row["mean"], row["sd"]) == pytest.approx((4.0, 3.535534), abs=1e-6)
    scaled = add_standardized(add_model_inputs(df), [4.0] + [1.0] * 6, [3.535534] + [0.0] * 6)
    assert scaled.agg(F.max("_z1")).first()[0] == 0.0  # constant column becomes 0


def test_contamination_threshold(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "s double")
    _, (t,) = exact_percentiles(df, "s", [0.95])
    assert t == pytest.approx(8.95)
    assert flag_by_contamination(df, "s", "f").agg(F.sum("f")).first()[0] == 1
    same = spark.createDataFrame([(5.0,)] * 10 + [(None,)], "s double")
    assert flag_by_contamination(same, "s", "f").agg(F.sum("f")).first()[0] == 0


@pytest.mark.parametrize("limit", [3, 50_000])
def test_exact_percentiles_match_numpy(spark, limit):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=3000), np.full(2000, 0.25), rng.integers(0, 5, 1000).astype(float)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double").repartition(5)
    ps = [0.0, 0.01, 0.25, 0.5, 0.75, 0.95, 1.0]
    n, got = exact_percentiles(df, "v", ps, accuracy=100, collect_limit=limit)
    assert n == len(values)
    assert got == pytest.approx(list(np.percentile(values, [100 * p for p in ps])), abs=1e-12)


def test_large_and_small_clusters():
    assert sorted(large_clusters([60, 32, 4, 4])) == [0, 1]
    assert large_clusters([25, 25, 25, 25]) is None


def test_lookup_join_split_path_equals_plain_join(spark):
    from claimscope.operators.stats import lookup_join

    # One hot key carrying most rows, many cold keys, and rows whose key is NULL or missing from the table.
    rows = spark.createDataFrame([("hot", i) for i in range(500)] + [(f"k{i}", i) for i in range(50)] + [(None, 0), ("zz", 1)], "k string, i int")
    table = spark.createDataFrame([("hot", 500, "H")] + [(f"k{i}", 1, f"C{i}") for i in range(50)], "k string, w long, v string")
    plain = sorted(map(tuple, rows.join(table, ["k"], "left").collect()), key=str)
    split = sorted(map(tuple, lookup_join(rows, table, ["k"], "w", 552, max_broadcast_rows=0, hot_share=0.1).collect()), key=str)
    assert split == plain


def test_single_feature_operators_match_the_feature_table(spark, sf0001):
    from claimscope.sources.tables import read_table

    claims = read_table(spark, sf0001, "synthetic_claims")
    whole = {r["CLM_ID"]: r for r in features.claim_features(claims).collect()}
    one = features.patient_dx_drg_dup_ct(features.physician_pair_concentration(
        features.provider_daily_claim_ct(features.payment_per_los(features.los_zscore_in_drg(features.payment_zscore_in_drg(claims))))))
    for r in one.collect():
        w = whole[r["CLM_ID"]]
        for c in ["payment_zscore_in_drg", "los_zscore_in_drg", "payment_per_los", "provider_daily_claim_ct",
                  "same_at_op_physician", "physician_pair_concentration", "patient_dx_drg_dup_ct"]:
            assert r[c] == pytest.approx(w[c]) if w[c] is not None else r[c] is None


def test_standardize_and_log_scale(spark):
    from claimscope.operators.model_inputs import log_scale, standardize

    df = spark.createDataFrame([(1.0, -2.0), (2.0, 0.0), (3.0, None), (10.0, 8.0)], "a double, b double")
    logged = [r[0] for r in log_scale(df, ["b"]).select("b").collect()]
    assert logged[0] == 0.0 and logged[1] == 0.0 and logged[2] is None and logged[3] == pytest.approx(math.log(9.0))
    out = standardize(df, ["a"]).collect()
    assert [r["a"] for r in out] == pytest.approx([(v - 4) / 3.535534 for v in (1, 2, 3, 10)], abs=1e-6)
