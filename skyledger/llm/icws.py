"""Improved consistent weighted sampling (ICWS), based on Ioffe, "Improved Consistent Sampling, Weighted Minhash and
L1 Sketching" (2010). Samples of two weighted sets collide with probability equal to their weighted Jaccard similarity.
"""

import numpy as np

from skyledger.llm.words import splitmix64_finalize

# Process elements in chunks so the working arrays fit in the CPU cache regardless of set size.
_ELEMENTS_PER_STEP = 256


def weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return a signature of `n_samples` hashes for a set of 64-bit `elements` with positive `weights`."""
    salts = splitmix64_finalize(
        np.arange(1, 2 * n_samples + 1, dtype=np.uint64)
    ).reshape(2, n_samples, 1)
    sample_idx = np.arange(n_samples)
    min_log_a = np.full(n_samples, np.inf)
    signature = np.zeros(n_samples, np.uint64)
    log_weights = np.log(weights).astype(np.float32)
    for start in range(0, len(elements), _ELEMENTS_PER_STEP):
        chunk = slice(start, start + _ELEMENTS_PER_STEP)
        r, c, beta = _variates(splitmix64_finalize(elements[chunk] ^ salts))
        t = np.floor(log_weights[chunk] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=1)
        sample = elements[chunk][min_idx] + splitmix64_finalize(
            t[sample_idx, min_idx].astype(np.int64).view(np.uint64)
        )
        signature = np.where(log_a[sample_idx, min_idx] < min_log_a, sample, signature)
        min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
    return signature


def band_keys(
    elements: np.ndarray, weights: np.ndarray, bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one LSH bucket key per band of `rows_per_band` samples. Different bands get different keys."""
    salted_signature = weighted_minhash(
        elements, weights, bands * rows_per_band
    ) + np.arange(bands * rows_per_band, dtype=np.uint64)
    return (
        splitmix64_finalize(salted_signature)
        .reshape(bands, rows_per_band)
        .sum(axis=1)
        .view(np.int64)
    )


def _variates(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return r, c ~ Gamma(2, 1) and beta ~ U(0, 1). The smallest c determines the sample, so c gets the most bits."""
    uniform_16bit = (bits[0].view(np.uint16).astype(np.float32) + 0.5) / 2**16
    uniform_23bit = (
        (bits[1].view(np.uint32) >> 9).view(np.int32).astype(np.float32) + 0.5
    ) / 2**23
    return (
        -np.log(uniform_16bit[:, 0::4] * uniform_16bit[:, 1::4]),
        -np.log(uniform_23bit[:, 0::2] * uniform_23bit[:, 1::2]),
        uniform_16bit[:, 2::4].copy(),
    )
