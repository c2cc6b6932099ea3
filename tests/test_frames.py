import datetime as dt

import pytest

from tablewright.plans.frames import jobs, oracle
from tablewright.streaming import frames as fs

JOBS = [
    ("frame_pad_boxes", jobs.frame_pad_boxes_job),
    ("frame_stream_ingest", jobs.frame_stream_ingest_job),
    ("frame_dead_letters", jobs.frame_dead_letters_job),
    ("frame_stream_throttle", jobs.frame_stream_throttle_job),
    ("frame_stream_progress", jobs.frame_stream_progress_job),
]


def test_pad_example(spark):
    df = spark.createDataFrame([(1, 64, 64, [(2, 2, 60, 50)])], "msg_id long, width int, height int, faces array<struct<x:int,y:int,w:int,h:int>>")
    r = fs.pad_boxes(df).first()
    assert (r.x, r.y, r.w, r.h) == (0, 0, 64, 57)


def test_decode_reasons(spark):
    # Made-up payloads: a PNG header, a JPEG header without prefix, bad text, empty, NULL, a GIF header.
    rows = [(1, "data:image/png;base64,iVBORw0KGgoAAAA="), (2, "/9j/4AAQ"), (3, "data:image/jpeg;base64,@@@"),
            (4, ""), (5, None), (6, "R0lGODlh")]
    df = spark.createDataFrame(rows, "msg_id long, payload string")
    got = {r.msg_id: (r.status, r.reason, r.mime) for r in fs.decode_frames(df).collect()}
    assert got == {
        1: ("ok", None, "png"), 2: ("ok", None, "jpeg"), 3: ("dead_letter", "bad_base64", None),
        4: ("dead_letter", "empty_payload", None), 5: ("dead_letter", "empty_payload", None),
        6: ("dead_letter", "unsupported_type", None),
    }


def test_late_files_and_repeats_lose_nothing(spark, tmp_path):
    # Made-up frames; the second file lands with frames received 20 minutes before those of the first.
    schema = "msg_id long, client_id string, frame_no int, sent_at timestamp, received_at timestamp, width int, height int, payload string, faces array<struct<x:int,y:int,w:int,h:int>>"
    start = dt.datetime(2024, 5, 1, 12)
    frame = lambda i, minutes, payload: (i, "cam", i, start + dt.timedelta(minutes=minutes), start + dt.timedelta(minutes=minutes), 8, 8, payload, [])
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    for rows in ([frame(1, 30, "/9j/4AAQ"), frame(2, 31, "/9j/4AAQ")], [frame(3, 10, "/9j/4AAQ"), frame(2, 31, "/9j/4AAQ"), frame(4, 11, "/9j/4AAQ\n")]):
        frames = spark.createDataFrame(rows, schema)
        frames.coalesce(1).write.mode("append").parquet(landing)
        fs.ingest_frames(spark, landing, frames.schema, root, 1)
        fs.progress_frames(spark, landing, frames.schema, root, 1)
    assert {r.msg_id: r.reason for r in fs.ingest_result(spark, root).collect()} == {1: None, 2: None, 3: None, 4: "bad_base64"}
    assert [(r.frames_processed, r.last_msg_id) for r in fs.progress_result(spark, root).collect()] == [(3, 2)]
