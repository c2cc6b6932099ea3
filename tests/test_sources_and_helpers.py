import json
import math

import numpy as np
from pyspark.sql import types as T

from tablewright.operators import features
from tablewright.sources import files
from tests.test_detect import _png


def test_csv_json_and_documents(spark, tmp_path):
    csv_path = tmp_path / "t.csv"
    csv_path.write_text('a,b\n1,"x, y"\n2,\n')
    rows = sorted(files.read_csv(spark, str(csv_path)).collect())
    assert rows[0].a == 1 and rows[0].b == "x, y" and rows[1].b is None
    env = tmp_path / "env.json"
    # A made-up catalogue envelope with a list of records.
    env.write_text(json.dumps({"products": [{"id": 1, "title": "a"}, {"id": 2, "title": "b"}], "total": 2}))
    schema = T.StructType([T.StructField("products", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()), T.StructField("title", T.StringType())]))), T.StructField("total", T.IntegerType())])
    assert sorted(r.id for r in files.read_json_records(spark, str(env), "products", schema).collect()) == [1, 2]
    docs = tmp_path / "docs.jsonl"
    docs.write_text('{"_id": "a", "name": "Ahmed", "age": 26}\n{"_id": "b", "name": "Sara"}\n')
    dschema = "_id string, name string, age int, department_id string"
    got = {r["_id"]: (r.age, r.department_id) for r in files.scan_documents(spark, str(docs), dschema).collect()}
    assert got == {"a": (26, None), "b": (None, None)}


def test_managed_table_created_once(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert files.create_managed(spark, "scratch_db", "t_once", df) is True
    assert files.create_managed(spark, "scratch_db", "t_once", df) is False
    assert spark.table("scratch_db.t_once").count() == 1


def test_image_folder_source(spark, tmp_path):
    img = np.random.default_rng(1).integers(0, 256, size=(4, 5, 3), dtype=np.uint8)
    for cls in ("with_mask", "without_mask"):
        d = tmp_path / "train" / cls
        d.mkdir(parents=True)
        (d / "a.png").write_bytes(_png(img))
    (tmp_path / "train" / "with_mask" / "broken.png").write_bytes(b"not an image")
    rows = {r.path: r for r in files.read_image_folder(spark, str(tmp_path)).collect()}
    good = rows["train/with_mask/a.png"]
    assert (good.height, good.width, good.n_channels, good.class_name) == (4, 5, 3, "with_mask")
    assert np.array_equal(np.frombuffer(good.pixels, dtype=np.uint8).reshape(4, 5, 3), img)
    assert rows["train/with_mask/broken.png"].height == -1 and rows["train/with_mask/broken.png"].pixels is None


def test_feature_helpers(spark):
    df = spark.createDataFrame([(0, "b"), (2, None), (1, "a")], "i int, s string")
    vecs = {r.i: r.v.toArray().tolist() for r in features.one_hot(df, "i", "v").collect()}
    assert vecs[2] == [0.0, 0.0, 1.0]
    codes = {r.s: r.c for r in features.alphabetical_index(df, "s", "c").collect()}
    assert codes == {"a": 0, "b": 1, "nan": 2}
    w = {r.s: r.weight for r in features.class_weights(df.fillna("nan"), "s").collect()}
    assert math.isclose(sum(w.values()), 3.0)
