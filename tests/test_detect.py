import base64
import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.plans.frames import jobs
from tablewright.streaming.detect import _cut
from tests.conftest import data_dir


def _png(img: np.ndarray) -> bytes:
    # A small made-up RGB image encoded as PNG (filter 0 rows).
    h, w, _ = img.shape
    raw = b"".join(b"\x00" + img[y].tobytes() for y in range(h))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)) + chunk(
        b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_watch_counts_every_frame_once_and_beats_the_majority(spark):
    result, root = jobs.mask_watch(spark, data_dir("sf0.1"))
    frames = spark.read.parquet(f"{data_dir('sf0.1')}/gate_frames.parquet").dropDuplicates(["msg_id"])
    want = {r.client_id: r["count"] for r in frames.groupBy("client_id").count().collect()}
    got = result.collect()
    assert {r.client_id: r.frames for r in got} == want
    assert sum(r.faces for r in got) > 0 and all(0 <= r.unmasked_faces <= r.faces for r in got)
    dead = spark.read.parquet(f"{root}/dead_letters").select("msg_id").distinct().count()
    assert sum(r.bad_frames for r in got) == dead >= frames.where(F.col("payload").isNull()).count()
    report = spark.read.parquet(f"{root}/report").first()
    assert report.accuracy > report.majority


def test_swap_records_versions(spark, folder):
    rows = jobs.frame_swap_model_job(spark, folder).collect()
    assert {r.model_version for r in rows} == {1, 2}
    assert len({r.msg_id for r in rows}) == len(rows) and sum(r["count"] for r in rows) > 0


def test_faces_are_cut_out_in_small_batches():
    picture = {"height": 2, "width": 2, "nChannels": 3, "data": bytes(12)}
    frames = pd.DataFrame({"msg_id": range(600), "picture": [picture] * 600, "boxes": [[{"x": 0, "y": 0, "w": 1, "h": 2}]] * 600})
    assert [len(part) for part in _cut(iter([frames]))] == [256, 256, 88]
