"""Streaming jobs over small landing folders built by the tests, including a late negative segment and a restart."""

from __future__ import annotations

from claimscope.operators.cleaning import clean_claims
from claimscope.operators.features import provider_daily_counts
from claimscope.schema import RAW_COLUMNS, RAW_SCHEMA
from claimscope.streaming import claims as stream
from claimscope.streaming.clean_table import clean_table, update_clean_table


def raw(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


# Made-up claim rows: claim 1 pays, then its second segment arrives late with a negative amount.
FIRST = [
    {"CLM_ID": "1", "PRVDR_NUM": "P", "CLM_FROM_DT": "20080101", "CLM_PMT_AMT": "100", "AT_PHYSN_NPI": "A"},
    {"CLM_ID": "2", "PRVDR_NUM": "P", "CLM_FROM_DT": "20080101", "CLM_PMT_AMT": "200", "AT_PHYSN_NPI": "B"},
    {"CLM_ID": None, "PRVDR_NUM": "Q", "CLM_FROM_DT": "2008-01-02", "CLM_PMT_AMT": "50", "AT_PHYSN_NPI": "C"},
    {"CLM_ID": "3", "PRVDR_NUM": "P", "CLM_FROM_DT": "20080101", "CLM_PMT_AMT": "", "AT_PHYSN_NPI": " "},
]
SECOND = [
    {"CLM_ID": "1", "PRVDR_NUM": "P", "CLM_FROM_DT": "20080105", "CLM_PMT_AMT": "-30", "AT_PHYSN_NPI": "A"},
    {"CLM_ID": "2", "PRVDR_NUM": "P", "CLM_FROM_DT": "20080101", "CLM_PMT_AMT": "200", "AT_PHYSN_NPI": "B"},
    {"CLM_ID": "4", "PRVDR_NUM": "R", "CLM_FROM_DT": "20080103", "CLM_PMT_AMT": "abc", "AT_PHYSN_NPI": "D"},
]


def run_twice(spark, tmp_path, start):
    landing = str(tmp_path / "landing")
    raw(spark, FIRST).coalesce(1).write.parquet(f"{landing}/s0")
    start(stream.read_landing(spark, f"{landing}/*"), str(tmp_path)).awaitTermination()
    raw(spark, SECOND).coalesce(1).write.parquet(f"{landing}/s1")
    start(stream.read_landing(spark, f"{landing}/*"), str(tmp_path)).awaitTermination()
    return raw(spark, FIRST + SECOND)


def test_clean_stream_equals_batch_after_restart(spark, tmp_path):
    everything = run_twice(spark, tmp_path, lambda s, r: stream.start_clean_claims(s, f"{r}/events", f"{r}/ckpt"))
    got = sorted(map(tuple, stream.clean_claims_table(spark, str(tmp_path / "events")).collect()), key=str)
    want = sorted(map(tuple, clean_claims(everything).collect()), key=str)
    assert got == want
    assert all(r[1] != "1" for r in got)


def test_daily_counts_take_back_a_late_negative_claim(spark, tmp_path):
    everything = run_twice(spark, tmp_path, lambda s, r: stream.start_provider_daily_counts(s, f"{r}/deltas", f"{r}/ckpt"))
    got = sorted(map(tuple, stream.provider_daily_counts_from_deltas(spark, str(tmp_path / "deltas")).collect()), key=str)
    want = sorted(map(tuple, provider_daily_counts(clean_claims(everything)).collect()), key=str)
    assert got == want


def test_daily_counts_of_a_claim_that_spans_batches(spark, tmp_path):
    # More rows than an Arrow batch holds, and the negative one last: the claim was never counted, so nothing is taken back.
    day = {"PRVDR_NUM": "P", "CLM_FROM_DT": "20080101", "AT_PHYSN_NPI": "A"}
    rows = [{"CLM_ID": "1", "CLM_PMT_AMT": "100", **day}] * 12_000 + [{"CLM_ID": "1", "CLM_PMT_AMT": "-1", **day}]
    rows += [{"CLM_ID": str(i), "CLM_PMT_AMT": "5", **day} for i in (2, 2, 2, 2, 3)]
    raw(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/landing/s0")
    stream.start_provider_daily_counts(stream.read_landing(spark, f"{tmp_path}/landing/*"), f"{tmp_path}/deltas", f"{tmp_path}/ckpt").awaitTermination()
    assert [r["claim_ct"] for r in stream.provider_daily_counts_from_deltas(spark, f"{tmp_path}/deltas").collect()] == [5]


def test_quality_profile_keeps_running_totals(spark, tmp_path):
    everything = run_twice(spark, tmp_path, lambda s, r: stream.start_quality_profile(s, f"{r}/profile", f"{r}/ckpt"))
    from claimscope.operators.quality import quality_profile

    assert tuple(stream.latest_profile(spark, str(tmp_path / "profile")).first()) == tuple(quality_profile(everything).first())


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_clean_table_is_updated_from_new_log_files_alone(spark, tmp_path):
    landing, log, table = (str(tmp_path / name) for name in ("landing", "events", "table"))
    arrived = []

    def land(rows):
        arrived.extend(rows)
        raw(spark, rows).coalesce(1).write.parquet(f"{landing}/s{len(arrived)}")
        stream.start_clean_claims(stream.read_landing(spark, f"{landing}/*"), log, str(tmp_path / "ckpt")).awaitTermination()
        return update_clean_table(spark, log, table)

    assert rows_of(clean_table(spark, table)) == []
    before = rows_of(land(FIRST))
    assert before == rows_of(clean_claims(raw(spark, arrived))) and len(before) == 3
    # What was read once isn't read again: the old log files hold no Parquet any more.
    for file in (tmp_path / "events").glob("*.parquet"):
        file.write_bytes(b"spoiled by the test")
        (tmp_path / "events" / f".{file.name}.crc").unlink(missing_ok=True)
    assert rows_of(land(SECOND)) == rows_of(clean_claims(raw(spark, arrived)))
    negative_without_id = {"CLM_ID": None, "CLM_PMT_AMT": "-1", "AT_PHYSN_NPI": "A"}
    late = [negative_without_id, {"CLM_ID": "1", "PRVDR_NUM": "P", "CLM_PMT_AMT": "7", "AT_PHYSN_NPI": "A"}]
    after = rows_of(land(late))
    assert after == rows_of(clean_claims(raw(spark, arrived))) and {r[1] for r in after} == {"2", "4"}
    assert rows_of(update_clean_table(spark, log, table)) == after


def test_rows_without_a_claim_id_are_taken_back_together(spark, tmp_path):
    day = {"PRVDR_NUM": "P", "CLM_FROM_DT": "20080101", "AT_PHYSN_NPI": "A", "CLM_PMT_AMT": "1"}
    batches = [[{"CLM_ID": None, **day}] * 5 + [{"CLM_ID": "9", **day, "PRVDR_NUM": "Q"}], [{"CLM_ID": None, **day, "CLM_PMT_AMT": "-1"}]]
    arrived = []
    for i, rows in enumerate(batches):
        arrived += rows
        raw(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/landing/s{i}")
        stream.start_provider_daily_counts(stream.read_landing(spark, f"{tmp_path}/landing/*"), f"{tmp_path}/deltas", f"{tmp_path}/ckpt").awaitTermination()
        found = rows_of(stream.provider_daily_counts_from_deltas(spark, f"{tmp_path}/deltas"))
        assert found == rows_of(provider_daily_counts(clean_claims(raw(spark, arrived)))) and len(found) == 2 - i
