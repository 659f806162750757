"""Case files of referred claims and the group measure of physicians, on rows made up for the tests."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

from claimscope.operators.case_files import referral_case_files
from claimscope.operators.physician_groups import add_group_density, physician_groups
from claimscope.sources.tables import new_run_dir

SCHEMA = ("CLM_ID string, DESYNPUF_ID string, PRVDR_NUM string, ICD9_DGNS_CD_1 string, CLM_DRG_CD string, CLM_FROM_DT date, "
          "payment_zscore_in_drg double, los_zscore_in_drg double, provider_daily_claim_ct long, physician_pair_concentration double, "
          "model_agreement_count int, votes string")


def day(n: int | None) -> datetime.date | None:
    return None if n is None else datetime.date(2009, 1, 1) + datetime.timedelta(n)


def case_rows(spark, rows: list[tuple]) -> dict:
    """Rows of (claim, patient, provider, diagnosis, day, payment score, votes)."""
    full = [(c, p, v, x, "012", day(d), z, None, 3, 0.5, votes, "clash") for c, p, v, x, d, z, votes in rows]
    return {r.CLM_ID: r for r in referral_case_files(spark.createDataFrame(full, SCHEMA).repartition(3)).collect()}


def test_every_column_of_a_case_file(spark):
    found = case_rows(spark, [
        ("A", "p2", "v", "x", 10, 1.5, 3), ("A", "p1", None, "x", 40, None, 1), ("A", "p1", None, "x", 40, None, 1),
        ("B", "p2", "v", "x", 15, 0.0, 0), ("C", "p2", "v", "x", 16, 0.0, 2), ("D", "p1", "v", "x", 35, 0.0, 0), ("E", "p2", "v", "y", 10, 0.0, 0),
        ("F", "p2", "v", "x", None, 2.0, 4), (None, "p2", "v", "x", 10, 9.0, 4), ("G", None, None, None, 3, None, 3), ("H", None, "w", None, 5, 1.0, 0),
    ])
    assert set(found) == {"A", "F", "G"}
    a, f, g = found["A"], found["F"], found["G"]
    assert (a.votes, a.claim_rows, a.patients, a.providers, a.payment_zscore, a.stay_zscore) == (3, 3, ["p1", "p2"], ["v"], 1.5, None)
    assert (a.provider_day_claims, a.pair_concentration, a.duplicate_claims) == (3, 0.5, ["B", "D"])
    assert (f.votes, f.duplicate_claims) == (4, [])
    assert (g.patients, g.providers, g.payment_zscore, g.duplicate_claims) == ([], [], None, ["H"])


def test_duplicates_of_a_key_with_a_third_of_all_claims(spark):
    draw = random.Random(3)
    rows = [(f"{i}", "busy" if i % 3 == 0 else f"p{i % 50}", "v", "x", draw.randrange(60), 0.0, 3 if i % 7 == 0 else 0) for i in range(900)]
    rows += draw.sample(rows, 50)
    by_key = defaultdict(set)
    for claim, patient, _, _, start, _, _ in rows:
        by_key[patient].add((claim, start))
    for claim, r in case_rows(spark, rows).items():
        patient, start = next((p, s) for c, p, _, _, s, _, _ in rows if c == claim)
        assert r.duplicate_claims == sorted({c for c, s in by_key[patient] if abs(s - start) <= 5 and c != claim})


def test_closed_pairs_of_physicians_are_dense(spark):
    # Two physicians with six claims of their own, and a chain of six others.
    pairs = [("a", "b")] * 5 + [("b", "a")] + [(f"m{i}", f"m{i + 1}") for i in range(5)]
    rows = [*pairs, ("a", "Unknown"), ("Unknown", "b"), (None, None), ("solo", "solo"), ("Unknown", "")]
    claims = spark.createDataFrame([(i, at, op, 1) for i, (at, op) in enumerate(rows)], "id int, AT_PHYSN_NPI string, OP_PHYSN_NPI string, group_id int")
    groups = physician_groups(claims, new_run_dir(spark, "density-test"))
    found = {r.id: r.physician_group_density for r in add_group_density(claims, groups).collect()}
    assert [found[i] for i in range(len(rows))] == [6.0] * 6 + [5 / 15] * 5 + [6.0, 6.0, 0.0, 0.0, 0.0]
