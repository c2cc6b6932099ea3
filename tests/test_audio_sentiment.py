import math

import numpy as np
import pytest

from tablewright.plans.audio import sentiment
from tablewright.plans.audio.mfcc import mfcc


def _slow_coefficients(x, rate, n=128, size=2048, hop=512):
    """Mean coefficients from the definitions, one frame, filter and coefficient at a time."""
    x = np.concatenate([np.zeros(size // 2), x, np.zeros(size // 2)])
    to_mel = lambda f: f * 3 / 200 if f < 1000 else 15 + 27 * math.log(f / 1000) / math.log(6.4)
    to_hz = lambda m: m * 200 / 3 if m < 15 else 1000 * 6.4 ** ((m - 15) / 27)
    edges = [to_hz(to_mel(rate / 2) * i / (n + 1)) for i in range(n + 2)]
    freqs = np.arange(size // 2 + 1) * rate / size
    levels = []
    for start in range(0, len(x) - size + 1, hop):
        frame = x[start : start + size] * (0.5 - 0.5 * np.cos(2 * np.pi * np.arange(size) / size))
        power = np.abs(np.fft.fft(frame)[: size // 2 + 1]) ** 2
        for a, b, c in zip(edges, edges[1:], edges[2:]):
            levels.append(2 / (c - a) * (np.interp(freqs, [a, b, c], [0, 1, 0]) * power).sum())
    db = 10 * np.log10(np.maximum(levels, 1e-10)).reshape(-1, n)
    db = np.maximum(db, db.max() - 80).mean(axis=0)
    return [math.sqrt((1 if k == 0 else 2) / n) * sum(db[i] * math.cos(math.pi * k * (i + 0.5) / n) for i in range(n)) for k in range(n)]


@pytest.mark.parametrize("length", [1, 700, 5000])
def test_coefficients_follow_their_definition(length):
    x = np.random.default_rng(length).normal(0, 0.2, length) + np.sin(np.arange(length) / 3)
    assert np.allclose(mfcc(x, 8000).mean(axis=1), _slow_coefficients(x, 8000), atol=1e-6)


def test_classifier_beats_the_majority_and_labels_the_rest(spark, folder, tmp_path, monkeypatch):
    parts, cut = [], sentiment.in_parts
    monkeypatch.setattr(sentiment, "in_parts", lambda *a: parts.append(cut(*a)) or parts[-1])
    clips = spark.read.parquet(f"{folder}/audio_clips.parquet")
    odd = spark.createDataFrame([(-1, "x", "Neutral", 8000, None), (-2, "y", None, 8000, bytearray(b"")), (-3, "z", None, 8000, bytearray(b"\x01\x00"))], clips.schema)
    rows = {r.clip_id: r for r in sentiment.classify_clips(spark, clips.union(odd), str(tmp_path)).collect()}
    usable = {r.clip_id: r.class_name for r in clips.union(odd).collect() if r.pcm and len(r.pcm) > 1}
    test = [r for r in rows.values() if r.class_name is not None]
    assert {i for i, c in usable.items() if c is None} == {i for i, r in rows.items() if r.class_name is None}
    for name in {c for c in usable.values() if c}:
        assert sum(r.class_name == name for r in test) == math.floor(0.2 * list(usable.values()).count(name) + 0.5)
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert report.accuracy == pytest.approx(sum(r.predicted == r.class_name for r in test) / len(test))
    assert report.accuracy > report.majority and 0 < report.log_loss < 5
    assert all(1 / 3 <= r.probability <= 1 for r in rows.values())
    assert {-1, -2} < {r.clip_id for r in spark.read.parquet(f"{tmp_path}/unusable").collect()}
    assert [p.rdd.getNumPartitions() for p in parts] == [1]
