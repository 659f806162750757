"""CSV files read by many tasks: every split of a file must give the records that Python's reader gives. All values are made up for the tests."""

from __future__ import annotations

import csv
import io
import random

import pytest

from claimscope.sources import csv as source
from claimscope.sources.csv_records import csv_records, open_after

VALUES = ["plain", "", "comma, here", 'a "quoted" word', "two\nlines", "\n\n", 'ends with "', '"', "carriage\r\nreturn", " spaces ", "é\n漢,字", "x" * 300, "NULL", '",\n"']


@pytest.fixture
def small_splits(spark):
    """Splits of a few hundred bytes, so that most of them begin somewhere in a record."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum"]
    before = {n: spark.conf.get(n, None) for n in names}
    for name, value in zip(names, ("150", "0", "1")):
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def written(path, rows: list[list[str]], end: str = "\n") -> None:
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows(rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("values", [VALUES, [v for v in VALUES if "\n" not in v]])
def test_records_do_not_depend_on_the_splits(spark, small_splits, tmp_path, values, end):
    draw = random.Random(len(values))
    expected = []
    for name in ("a.csv", "b.csv"):
        rows = [[str(i), draw.choice(values), draw.choice(values)] for i in range(150)]
        rows[70] = ["id", "one", "two"]  # a row like the header stays
        expected += rows
        written(tmp_path / name, [["id", "one", "two"], *rows], end)
    df = source.read_csv_text(spark, str(tmp_path))
    assert df.columns == ["id", "one", "two"]
    assert csv_records(spark, str(tmp_path)).rdd.getNumPartitions() > 20
    # An empty value is written without quotes, as a missing one.
    assert sorted([x or "" for x in r] for r in df.collect()) == sorted(expected)


def test_quotes_inside_plain_values_are_plain():
    lines = ['5" disk,x', 'a,"b""",c', 'a,"b', '"a"b,"', 'x,""', '"""', '"",""""', 'a"b,c"d']
    assert [open_after(line, False) for line in lines] == [False, False, True, True, False, True, False, False]
    assert open_after('end",next', True) is False and open_after('still ""here', True) is True
    for line in lines:
        closed = line if not open_after(line, False) else line + 'z"'
        assert len(list(csv.reader(io.StringIO(closed + "\nnext,line\n")))) == 2


def test_a_file_that_ends_inside_a_value_is_an_error(spark, small_splits, tmp_path):
    (tmp_path / "cut.csv").write_text("id,one\n" + "1,x\n" * 200 + '2,"never closed\n' + "3,x\n" * 200)
    with pytest.raises(ValueError, match="ends inside a quoted value"):
        source.read_csv_text(spark, str(tmp_path))


def test_files_with_different_headers_are_an_error(spark, tmp_path):
    written(tmp_path / "a.csv", [["id", "one"], ["1", "x"]])
    written(tmp_path / "b.csv", [["one", "id"], ["x", "1"]])
    with pytest.raises(Exception, match="another header"):
        source.read_csv_text(spark, str(tmp_path)).collect()
    with pytest.raises(ValueError, match="lacks the columns two"):
        source.read_claims_csv(spark, str(tmp_path / "a.csv"), needed=["id", "two"])


def test_types_that_fit_all_values(spark, tmp_path):
    rows = [["1", "1.5", "2009-01-05", "true", "012x", "", "3000000000"], ["2", "3", "", "false", "5", "", "1"]]
    written(tmp_path / "t.csv", [["a", "b", "c", "d", "e", "f", "g"], *rows])
    assert [t for _, t in source.read_csv_inferred(spark, str(tmp_path)).dtypes] == ["int", "double", "date", "boolean", "string", "string", "bigint"]
