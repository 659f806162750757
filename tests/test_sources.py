"""CSV and Parquet sources and sinks: exact round trips on small tables written by the tests."""

from __future__ import annotations

import datetime

import pytest

from claimscope.functions import parse_claim_date, parse_number
from claimscope.operators.cleaning import type_export
from claimscope.schema import EXPORT_COLUMNS
from claimscope.sources import csv, tables


def test_headerless_export_round_trip(spark, tmp_path):
    path = tmp_path / "export.csv"
    # A made-up export row, with the client's NULL text and leading zeros.
    path.write_text(
        "ABC,100,26XH07,20080105,2008-01-09,1500.00,0.00,N1,Unknown,NULL,4,000,NULL,V5789,Unknown\n"
        "DEF,101,26XH07,2009-02-30,20090301,abc,0,N2,N3,NULL,,012,4019,NULL,8110\n"
    )
    named = csv.read_headerless_export(spark, str(path))
    assert named.columns == EXPORT_COLUMNS
    rows = type_export(named).orderBy("CLM_ID").collect()
    assert rows[0]["CLM_DRG_CD"] == "000" and rows[0]["OT_PHYSN_NPI"] is None and rows[0]["CLM_PMT_AMT"] == 1500.0
    assert rows[0]["CLM_FROM_DT"] == datetime.date(2008, 1, 5) and rows[0]["CLM_THRU_DT"] == datetime.date(2008, 1, 9)
    assert rows[1]["CLM_FROM_DT"] is None and rows[1]["CLM_PMT_AMT"] is None and rows[1]["CLM_UTLZTN_DAY_CNT"] is None
    assert rows[1]["CLM_DRG_CD"] == "012" and rows[1]["ICD9_DGNS_CD_1"] is None


def test_headerless_export_needs_fifteen_columns(spark, tmp_path):
    path = tmp_path / "narrow.csv"
    path.write_text("a,b,c\n")
    with pytest.raises(ValueError):
        csv.read_headerless_export(spark, str(path))


def test_claims_csv_keeps_codes_as_text(spark, tmp_path):
    path = tmp_path / "claims.csv"
    path.write_text("CLM_ID,CLM_DRG_CD,CLM_FROM_DT,CLM_PMT_AMT\n7,000,20080105,12.5\n8,NULL,2008-02-01,x\n")
    rows = csv.read_claims_csv(spark, str(path), numeric=("CLM_PMT_AMT",)).orderBy("CLM_ID").collect()
    assert rows[0]["CLM_DRG_CD"] == "000" and rows[0]["CLM_FROM_DT"] == datetime.date(2008, 1, 5)
    assert rows[1]["CLM_DRG_CD"] is None and rows[1]["CLM_PMT_AMT"] is None


def test_csv_keeps_text_exactly(spark, tmp_path):
    texts = ["V12 ", "  lead", 'a "quoted" word', "two\nlines", "comma, here", "", None, "back\\slash"]
    out = str(tmp_path / "texts")
    csv.write_csv(spark.createDataFrame(list(enumerate(texts)), "id int, code string"), out)
    rows = csv.read_claims_csv(spark, out, numeric=("id",), dates=()).orderBy("id").collect()
    assert [r["code"] for r in rows] == texts


def test_only_whole_texts_are_numbers_and_dates(spark):
    texts = ["4000", " 4000.5 ", "4000\n", "20080105", "2008-01-05", "-20080105", "2008-1-5", "20080105\n", "120080105"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t").alias("n"), parse_claim_date("t").alias("d")).collect()
    assert [r["n"] for r in rows[:3]] == [4000.0, 4000.5, None]
    day = datetime.date(2008, 1, 5)
    assert [r["d"] for r in rows[3:]] == [day, day, None, None, None, None]


def test_write_csv_then_read_inferred(spark, tmp_path):
    df = spark.createDataFrame([("a, b", 1.5), ("c", 2.0)], "antecedents string, lift double")
    out = str(tmp_path / "rules")
    csv.write_csv(df, out)
    back = csv.read_csv_inferred(spark, out).orderBy("lift").collect()
    assert [(r["antecedents"], r["lift"]) for r in back] == [("a, b", 1.5), ("c", 2.0)]


def test_materialize_reads_back_and_never_replaces(spark, tmp_path):
    out = str(tmp_path / "stage")
    assert tables.materialize(spark.range(5), out).count() == 5
    assert tables.path_exists(spark, out + "/_SUCCESS")
    with pytest.raises(Exception):
        tables.materialize(spark.range(3), out)
    assert spark.read.parquet(out).count() == 5
    retry = tables.fresh_path(spark, out)
    assert retry != out and tables.finished_copy(spark, out) == out


def test_small_table_scan_is_spread(spark, sf0001):
    df = tables.read_table(spark, sf0001, "synthetic_claims")
    assert df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert tables.read_table(spark, sf0001, "synthetic_claims", spread=False).count() == df.count()


def test_stages_are_smaller_than_with_the_default_codec(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("sha2(cast(id % 7000 AS string), 256) AS text", "id").coalesce(1)
    written = tables.materialize(rows, str(tmp_path / "stage"))
    rows.write.option("compression", "snappy").parquet(str(tmp_path / "plain"))
    size = {name: sum(f.stat().st_size for f in (tmp_path / name).glob("*.parquet")) for name in ("stage", "plain")}
    assert size["stage"] < 0.8 * size["plain"]
    assert written.exceptAll(rows).isEmpty() and written.count() == 20_000
