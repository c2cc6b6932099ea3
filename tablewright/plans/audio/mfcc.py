"""Mel-frequency cepstral coefficients of labelled clips, averaged over time.

Clips are (clip_id, label, content) rows holding WAV bytes, paired from a
manifest of file names and classes with the binary files. Each clip is decoded
and transformed inside an Arrow batch (numpy), whole: frames of ``n_fft``
samples every ``hop`` samples, Hann window, power spectrum, Slaney mel filter
bank, decibels clipped 80 dB below the peak, orthonormal DCT-II; the clip's
feature is the mean of each coefficient over its frames. No frames leave the
task, so there is no shuffle.
"""

from __future__ import annotations

import io
import math
import wave

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_manifest_files(spark: SparkSession, manifest: str, root: str, name_col: str = "Filename", class_col: str = "Class") -> DataFrame:
    """Manifest rows (file name, class) joined to the files' bytes under ``root``."""
    rows = spark.read.option("header", "true").csv(manifest).select(
        F.col(name_col).alias("filename"), F.col(class_col).alias("label")
    )
    files = spark.read.format("binaryFile").load(root).select(
        F.element_at(F.split("path", "/"), -1).alias("filename"), "content"
    )
    return rows.join(files, "filename").select(F.col("filename").alias("clip_id"), "label", "content")


def decode_wav(content: bytes) -> tuple[int, np.ndarray]:
    """Sample rate and mono samples in [-1, 1] of 8- or 16-bit PCM WAV bytes."""
    with wave.open(io.BytesIO(content)) as w:
        rate, width, channels = w.getframerate(), w.getsampwidth(), w.getnchannels()
        raw = w.readframes(w.getnframes())
    if width == 2:
        x = np.frombuffer(raw, dtype="<i2").astype(np.float64) / 32768.0
    elif width == 1:
        x = (np.frombuffer(raw, dtype=np.uint8).astype(np.float64) - 128.0) / 128.0
    else:
        raise ValueError(f"unsupported sample width {width}")
    return rate, x.reshape(-1, channels).mean(axis=1)


def _hz_to_mel(f):
    f = np.asarray(f, dtype=np.float64)
    lin = f / (200.0 / 3)
    logstep = math.log(6.4) / 27.0
    return np.where(f >= 1000.0, 15.0 + np.log(np.maximum(f, 1e-10) / 1000.0) / logstep, lin)


def _mel_to_hz(m):
    m = np.asarray(m, dtype=np.float64)
    logstep = math.log(6.4) / 27.0
    return np.where(m >= 15.0, 1000.0 * np.exp(logstep * (m - 15.0)), m * (200.0 / 3))


def mel_filters(sr: int, n_fft: int, n_mels: int) -> np.ndarray:
    freqs = np.linspace(0, sr / 2, 1 + n_fft // 2)
    mel_f = _mel_to_hz(np.linspace(_hz_to_mel(0.0), _hz_to_mel(sr / 2), n_mels + 2))
    fdiff = np.diff(mel_f)
    ramps = mel_f[:, None] - freqs[None, :]
    lower = -ramps[:-2] / fdiff[:-1, None]
    upper = ramps[2:] / fdiff[1:, None]
    weights = np.maximum(0.0, np.minimum(lower, upper))
    return weights * (2.0 / (mel_f[2:] - mel_f[:-2]))[:, None]


def dct_ortho(n: int) -> np.ndarray:
    k = np.arange(n)[:, None]
    i = np.arange(n)[None, :]
    m = np.cos(np.pi * k * (2 * i + 1) / (2 * n)) * math.sqrt(2.0 / n)
    m[0] /= math.sqrt(2.0)
    return m


def mfcc(x: np.ndarray, sr: int, n_mfcc: int = 128, n_fft: int = 2048, hop: int = 512, n_mels: int = 128) -> np.ndarray:
    """(n_mfcc, frames) coefficients of one whole clip."""
    padded = np.pad(x, (n_fft // 2, n_fft // 2))
    if len(padded) < n_fft:
        padded = np.pad(padded, (0, n_fft - len(padded)))
    frames = 1 + (len(padded) - n_fft) // hop
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(n_fft) / n_fft)
    idx = np.arange(n_fft)[None, :] + hop * np.arange(frames)[:, None]
    power = np.abs(np.fft.rfft(padded[idx] * window, axis=1)) ** 2
    mel = mel_filters(sr, n_fft, n_mels) @ power.T
    db = 10.0 * np.log10(np.maximum(mel, 1e-10))
    db = np.maximum(db, db.max() - 80.0)
    return (dct_ortho(n_mels) @ db)[:n_mfcc]


def mfcc_means(clips: DataFrame, n_mfcc: int = 128) -> DataFrame:
    """(clip_id, label, sample_rate, mfcc): each clip's coefficients averaged over time."""

    @F.pandas_udf(T.StructType([T.StructField("sample_rate", T.IntegerType()), T.StructField("mfcc", T.ArrayType(T.DoubleType()))]))
    def features(content: pd.Series) -> pd.DataFrame:
        rates, values = [], []
        for data in content:
            sr, x = decode_wav(bytes(data))
            rates.append(sr)
            values.append(mfcc(x, sr, n_mfcc).mean(axis=1))
        return pd.DataFrame({"sample_rate": rates, "mfcc": values})

    return clips.select("clip_id", "label", features("content").alias("f")).select("clip_id", "label", "f.sample_rate", "f.mfcc")
