import pytest
from pyspark.sql import functions as F

from tablewright.operators.mutations import patch_by_key
from tablewright.sources.catalog_feed import review_time
from tablewright.sources.delimited import WAREHOUSE_TEXT, read_text, write_text


def test_text_copies_keep_spaces(spark, tmp_path):
    rows = [(1, " both "), (2, "  "), (3, ""), (4, None), (5, 'a, "b"\n c ')]
    frame = spark.createDataFrame(rows, "id long, name string")
    write_text(frame, str(tmp_path / "copy"), WAREHOUSE_TEXT)
    assert sorted(map(tuple, read_text(spark, str(tmp_path / "copy"), frame.schema, WAREHOUSE_TEXT).collect())) == rows


def test_repeated_patch_keys_are_refused(spark):
    table = spark.createDataFrame([(1, "a")], "id long, name string")
    patches = spark.createDataFrame([(1, "b", ["name"]), (1, "c", ["name"])], "id long, name string, set_fields array<string>")
    with pytest.raises(ValueError, match="several patches"):
        patch_by_key(table, patches, "id", ["name"])


def test_a_time_without_a_date_is_no_review_time(spark):
    rows = spark.createDataFrame([("12:30",), ("2024-05-01T10:00:00.000Z",), ("junk",)], "date string").select(F.col("date"), review_time().alias("t")).collect()
    assert [r.t is not None for r in rows] == [False, True, False]
