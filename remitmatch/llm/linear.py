"""Hashed text features and the linear models trained on them.

Texts become vectors of hashed byte n-gram counts. Models are trained on a
bounded sample of such vectors on the driver and applied inside tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmatch.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: Bytes hashed at a time, so a very long text needs no more memory than a short one.
CHUNK = 1 << 20


def ngram_counts(data: bytes, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Counts of the hashed byte n-grams of ``data`` in ``2**bits`` buckets."""
    counts = np.zeros(1 << bits)
    longest = max(sizes)
    for start in range(0, max(len(data), 1), CHUNK):
        block = np.frombuffer(data[start:start + CHUNK + longest - 1], dtype=np.uint8).astype(np.uint32)
        for n in sizes:
            starts = min(CHUNK, len(block) - n + 1)
            if starts <= 0:
                continue
            key = np.full(starts, n, dtype=np.uint32)
            for k in range(n):
                key = key * np.uint32(257) + block[k:k + starts]
            counts += np.bincount((key * np.uint32(2654435761)) >> np.uint32(32 - bits), minlength=1 << bits)
    return counts


def unit_vector(counts: np.ndarray) -> np.ndarray:
    """Square roots of the counts, scaled to length one (all zero stays zero)."""
    total = counts.sum()
    return np.sqrt(counts / total) if total else counts


def _descend(gradient, width: int, smoothness: float, steps: int) -> np.ndarray:
    """Accelerated gradient descent from zero."""
    w = ahead = np.zeros(width)
    for k in range(steps):
        new = ahead - gradient(ahead) / smoothness
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


def _spread(x: np.ndarray) -> float:
    """Largest eigenvalue of ``x'x``, by power iteration."""
    v = np.ones(x.shape[1])
    for _ in range(30):
        v = x.T @ (x @ v)
        v /= max(np.linalg.norm(v), 1e-12)
    return float(np.linalg.norm(x @ v) ** 2) * 1.05


def with_bias(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def fit_svm(x: np.ndarray, sign: np.ndarray, cost: float = 10.0, steps: int = 200) -> np.ndarray:
    """Linear support vector machine (squared hinge loss); the last weight is the bias."""
    x = with_bias(x)
    share = cost / len(x)

    def gradient(w):
        gap = np.maximum(0, 1 - sign * (x @ w))
        return w * 1e-3 - 2 * share * (x.T @ (gap * sign))

    return _descend(gradient, x.shape[1], 1e-3 + 2 * share * _spread(x), steps)


def fit_logistic(x: np.ndarray, target: np.ndarray, decay: float = 1e-5, steps: int = 400) -> np.ndarray:
    """Logistic regression on targets between 0 and 1; the last weight is the bias."""
    x = with_bias(x)

    def gradient(w):
        return w * decay + x.T @ (1 / (1 + np.exp(-(x @ w))) - target) / len(x)

    return _descend(gradient, x.shape[1], decay + _spread(x) / (4 * len(x)), steps)


def sampling_key(key: str, text: str) -> Column:
    """What decides whether a text is in a sample: its ``key`` or, where that is null, the text itself."""
    return F.coalesce(F.col(key).cast("string"), F.concat(F.lit("text "), F.xxhash64(text).cast("string")))


def in_sample(key: Column, share: Column | float, seed: int) -> Column:
    """True for about ``share`` of the keys, the same ones in every run."""
    lot = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30))
    return lot < F.lit(float(1 << 30)) * share


def vectors_of(rows: DataFrame, column: str) -> np.ndarray:
    """Collected feature vectors, stored as half-precision bytes in ``column``."""
    return np.stack([np.frombuffer(r[column], dtype=np.float16) for r in rows]).astype(np.float64)
