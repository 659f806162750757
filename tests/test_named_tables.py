"""Tables under fixed names: replaced in one step, readable later, never half old and half new. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from claimscope.plans import raw_claims
from claimscope.schema import RAW_COLUMNS, WORKING_COLUMNS
from claimscope.sources import named_tables
from claimscope.sources.named_tables import create_views, current_tables, named_table, outdated_folders, replace_table, replace_tables


def ids(df) -> list[int]:
    return sorted(r.id for r in df.collect())


def test_a_table_holds_the_last_rows_written(spark, tmp_path):
    root = str(tmp_path)
    replace_table(spark.range(5), "numbers", root)
    replace_table(spark.range(2), "others", root)
    # The new rows may be made from the old ones.
    replace_table(named_table(spark, "numbers", root).where("id > 2"), "numbers", root)
    later = spark.newSession()
    assert ids(named_table(later, "numbers", root)) == [3, 4]
    assert create_views(later, root) == ["numbers", "others"]
    assert later.sql("select count(*) from numbers join others using (id)").first()[0] == 0
    assert len(outdated_folders(spark, root)) == 1
    with pytest.raises(ValueError, match="no table missing"):
        named_table(spark, "missing", root)


def test_a_running_read_keeps_its_version(spark, tmp_path):
    root = str(tmp_path)
    before = replace_table(spark.range(3), "numbers", root)
    replace_table(spark.range(10, 12), "numbers", root)
    assert ids(before) == [0, 1, 2]


def test_unfinished_tables_are_refused(spark, tmp_path):
    root = str(tmp_path)
    replace_table(spark.range(3), "numbers", root)
    (tmp_path / "half").mkdir()
    with pytest.raises(ValueError, match="not completely written"):
        replace_tables(spark, {"numbers": str(tmp_path / "half")}, root)
    assert ids(named_table(spark, "numbers", root)) == [0, 1, 2]


def test_two_jobs_at_once_keep_each_others_tables(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    write, others = named_tables.write_new_file, []

    def interrupted(session, path, text):
        """Another job finishes between this one's look at the records and its own record."""
        if not others:
            others.append(True)
            replace_table(spark.range(7), "other", root)
        return write(session, path, text)

    monkeypatch.setattr(named_tables, "write_new_file", interrupted)
    replace_table(spark.range(1), "own", root)
    assert set(current_tables(spark, root)) == {"own", "other"}


def raw_rows(spark, data_dir: str, rows: list[dict]) -> str:
    """Writes a made-up raw claims table."""
    full = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    spark.createDataFrame(full, ", ".join(f"{c} string" for c in RAW_COLUMNS)).write.parquet(f"{data_dir}/inpatient_claims.parquet")
    return data_dir


def test_preprocessing_leaves_only_the_last_runs_rows(spark, tmp_path):
    claim = {"CLM_ID": "1", "DESYNPUF_ID": "P", "PRVDR_NUM": "A", "CLM_PMT_AMT": "10", "AT_PHYSN_NPI": "N", "ICD9_DGNS_CD_1": "x "}
    first = raw_rows(spark, str(tmp_path / "first"), [claim | {"CLM_ID": str(i), "PRVDR_NUM": str(i)} for i in range(9)])
    second = raw_rows(spark, str(tmp_path / "second"), [
        claim, claim, claim | {"CLM_ID": "2", "AT_PHYSN_NPI": " "}, claim | {"CLM_ID": "3", "SEGMENT": "1"},
        claim | {"CLM_ID": "3", "CLM_PMT_AMT": "-1"}, claim | {"CLM_ID": None, "CLM_DRG_CD": "", "PRVDR_NUM": None}])
    assert {r.table_name: r.row_count for r in raw_claims.database_preprocessing_run(spark, first).collect()} == {
        "project_clean": 9, "project_v2": 9, "diagnosisFREQUENCY": 1, "claimcountProvider": 9}
    expected = {"project_clean": 6, "project_v2": 3, "diagnosisFREQUENCY": 1, "claimcountProvider": 2}
    for _ in range(2):
        assert {r.table_name: r.row_count for r in raw_claims.database_preprocessing_run(spark, second).collect()} == expected
    later = spark.newSession()
    assert {name: named_table(later, name).count() for name in expected} == expected
    kept = named_table(later, "project_v2")
    assert kept.columns == WORKING_COLUMNS
    assert {(r.CLM_ID, r.CLM_DRG_CD, r.ICD9_DGNS_CD_1, r.CLM_PMT_AMT) for r in kept.collect()} == {
        ("1", "Unknown", "x ", "10"), (None, "Unknown", "x ", "10")}
    assert [tuple(r) for r in named_table(later, "claimcountProvider").collect()] == [("A", 1), (None, 0)]
    # The single summary job replaces its table too.
    raw_claims.provider_claim_counts(spark, first)
    assert named_table(later, "claimcountProvider").count() == 9
