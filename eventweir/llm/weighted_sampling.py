"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximums.
"""

import numpy as np

_UNIFORMS_PER_SAMPLE = 5
_ELEMENTS_PER_BATCH = 256


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers in place."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


class WeightedSampler:
    """Draws ``bands * rows`` samples from sets of 64-bit hashes with positive weights."""

    def __init__(self, bands: int, rows: int):
        self._bands, self._size = bands, bands * rows
        self._salts = splitmix64_finalize(
            np.arange(
                1, -(-_UNIFORMS_PER_SAMPLE * self._size // 4) + 1, dtype=np.uint64
            )
        )

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: per sample, a hash of the chosen element and its quantized weight."""
        sample_indices = np.arange(self._size)
        min_costs = np.full(self._size, np.inf)
        samples = np.zeros(self._size, np.uint64)
        for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
            batch = slice(start, start + _ELEMENTS_PER_BATCH)
            costs, steps = self._race(elements[batch], weights[batch])
            min_indices = costs.argmin(axis=0)
            selected_steps = (
                steps[min_indices, sample_indices].astype(np.int64).view(np.uint64)
            )
            batch_min_costs = costs[min_indices, sample_indices]
            np.copyto(
                samples,
                elements[batch][min_indices] + selected_steps,
                where=batch_min_costs < min_costs,
            )
            min_costs = np.minimum(min_costs, batch_min_costs)
        return splitmix64_finalize(samples ^ self._salts[: self._size])

    def band_keys(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all samples in that band match."""
        return (
            self.samples(elements, weights)
            .reshape(self._bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )

    def _race(
        self, elements: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the paper's ``ln a`` (cost) and ``t`` (step) for each element and sample.

        Random numbers are derived by hashing the element, so they are identical across sets and
        tasks.
        """
        bits = splitmix64_finalize(elements[:, None] + self._salts).view(np.uint16)
        bits = bits[:, : _UNIFORMS_PER_SAMPLE * self._size].reshape(
            len(elements), _UNIFORMS_PER_SAMPLE, self._size
        )
        uniforms = bits.swapaxes(0, 1).astype(np.float32, order="C")
        uniforms += 0.5
        uniforms *= 2.0**-16
        (r, c), beta = -np.log(uniforms[:2] * uniforms[2:4]), uniforms[4]
        steps = np.floor(np.log(weights, dtype=np.float32)[:, None] / r + beta)
        return np.log(c) - r * (steps - beta + 1), steps
