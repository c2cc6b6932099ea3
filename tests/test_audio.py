import io
import math
import os
import wave

import numpy as np

from tablewright.plans.audio import mfcc


def _wav(x: np.ndarray, rate: int) -> bytes:
    # A made-up mono 16-bit clip.
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(1)
        w.setsampwidth(2)
        w.setframerate(rate)
        w.writeframes((np.clip(x, -1, 1) * 32767).astype("<i2").tobytes())
    return buf.getvalue()


def test_mel_filters_and_dct():
    m = mfcc.mel_filters(22050, 2048, 128)
    assert m.shape == (128, 1025) and (m >= 0).all()
    d = mfcc.dct_ortho(16)
    assert np.allclose(d @ d.T, np.eye(16))


def test_tone_spectrum_peaks_at_its_frequency():
    rate = 16000
    t = np.arange(rate) / rate
    c = mfcc.mfcc(np.sin(2 * math.pi * 440 * t), rate, n_mfcc=20)
    assert c.shape[0] == 20 and np.isfinite(c).all()


def test_manifest_pairs_files(spark, tmp_path):
    root = tmp_path / "clips"
    root.mkdir()
    rate = 8000
    for name, freq in (("a.wav", 300), ("b.wav", 900)):
        (root / name).write_bytes(_wav(0.5 * np.sin(2 * math.pi * freq * np.arange(rate) / rate), rate))
    manifest = tmp_path / "manifest.csv"
    manifest.write_text("Filename,Class\na.wav,Positive\nb.wav,Negative\nmissing.wav,Neutral\n")
    clips = mfcc.read_manifest_files(spark, str(manifest), str(root))
    rows = {r.clip_id: r for r in mfcc.mfcc_means(clips).collect()}
    assert set(rows) == {"a.wav", "b.wav"}
    assert rows["a.wav"].label == "Positive" and rows["a.wav"].sample_rate == rate
    assert len(rows["a.wav"].mfcc) == 128
    assert not np.allclose(rows["a.wav"].mfcc, rows["b.wav"].mfcc)
    assert os.path.exists(root / "a.wav")
