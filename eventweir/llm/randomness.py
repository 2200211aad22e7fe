"""Randomness tests that distinguish generated keys from names, paths and other non-random strings.

A string is interpreted in the smallest encoding that contains its characters. Four statistics are
summed, each approximately chi-squared if the characters are independent and uniform:

- uniformity over the alphabet;
- uniformity over character classes (digits, uppercase, lowercase), which still has power when
  the string is shorter than its alphabet;
- the number of runs of the same character class;
- the serial correlation of adjacent symbols.

Passing these tests is weak evidence, since any short string passes. The null hypothesis is thus
that the string is *non-random*: it deviates from randomness by at least ``NON_RANDOM_EFFECT_SIZE``
per character. The sum is then noncentral chi-squared, and its lower tail is the p-value. Only a
string that is both uniform and long can have a small p-value.
"""

import math
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Mixed-case identifiers and paths have about twice this effect size.
NON_RANDOM_EFFECT_SIZE = 1.0
# The fraction of truly random strings that are rejected outright as non-uniform.
REJECTION_ALPHA = 1e-4


class Encoding:
    """An alphabet used to encode keys, divided into character classes."""

    def __init__(self, name: str, *classes: str):
        alphabet = "".join(classes).encode()
        self.name = name
        self.characters = frozenset(alphabet.decode())
        self._to_symbols = bytes.maketrans(alphabet, bytes(range(len(alphabet))))
        self._class_of = np.repeat(np.arange(len(classes)), list(map(len, classes)))
        self._class_shares = np.bincount(self._class_of) / len(alphabet)

    def statistics(self, string: str) -> dict[str, float]:
        """Return the test statistics, keyed by test name."""
        symbols = np.frombuffer(string.encode().translate(self._to_symbols), np.uint8)
        tests: dict[str, Callable[[np.ndarray], float]] = {
            "alphabet": self._alphabet_uniformity,
            "classes": self._class_uniformity,
            "runs": self._runs,
            "serial": self._serial_correlation,
        }
        return {name: float(test(symbols)) for name, test in tests.items()}

    def p_value(self, string: str) -> float:
        """Return the probability that a non-random string looks this random; 1 if clearly non-random."""
        total = sum(self.statistics(string).values())
        dof = len(self._class_shares) + 2
        if chi_squared_cdf(total, dof) > 1 - REJECTION_ALPHA:
            return 1.0
        return chi_squared_cdf(total, dof, NON_RANDOM_EFFECT_SIZE * len(string))

    def _alphabet_uniformity(self, symbols: np.ndarray) -> float:
        """Return Pearson's statistic as a squared z-score, to penalize excess uniformity too."""
        n, k = len(symbols), len(self._class_of)
        pearson = np.square(np.bincount(symbols), dtype=float).sum() * k / n - n
        return (pearson - (k - 1)) ** 2 / (2 * (k - 1) * (1 - 1 / n))

    def _class_uniformity(self, symbols: np.ndarray) -> float:
        expected = len(symbols) * self._class_shares
        observed = np.bincount(self._class_of[symbols], minlength=len(expected))
        return ((observed - expected) ** 2 / expected).sum()

    def _runs(self, symbols: np.ndarray) -> float:
        n_pairs = len(symbols) - 1
        n_transitions = np.count_nonzero(np.diff(self._class_of[symbols]))
        p_same_pair = (self._class_shares**2).sum()
        p_same_triple = (self._class_shares**3).sum()
        covariance_term = 2 * (n_pairs - 1) * (p_same_triple - p_same_pair**2)
        variance = n_pairs * p_same_pair * (1 - p_same_pair) + covariance_term
        return (n_transitions - n_pairs * (1 - p_same_pair)) ** 2 / variance

    def _serial_correlation(self, symbols: np.ndarray) -> float:
        k = len(self._class_of)
        z_scores = (symbols - (k - 1) / 2) / math.sqrt((k * k - 1) / 12)
        return (z_scores[1:] @ z_scores[:-1]) ** 2 / (len(symbols) - 1)


# Common key encodings, ordered by increasing alphabet size.
ENCODINGS = (
    Encoding("hex", digits, "abcdef"),
    Encoding("upper_hex", digits, "ABCDEF"),
    Encoding("base32", "234567", ascii_uppercase),
    Encoding("base36", digits, ascii_lowercase),
    Encoding("upper_base36", digits, ascii_uppercase),
    Encoding("base62", digits, ascii_uppercase, ascii_lowercase),
    Encoding("base64", f"{digits}+/", ascii_uppercase, ascii_lowercase),
    Encoding("base64url", f"{digits}-_", ascii_uppercase, ascii_lowercase),
)


def infer_encoding(string: str) -> Encoding | None:
    """Return the smallest encoding that contains every character of ``string``, or None."""
    chars = set(string)
    return next(
        (encoding for encoding in ENCODINGS if chars <= encoding.characters), None
    )


def chi_squared_cdf(value: float, dof: int, noncentrality: float = 0.0) -> float:
    """Return the (noncentral) chi-squared CDF, using Sankaran's approximation (1963)."""
    mean = dof + noncentrality
    half_variance = dof + 2 * noncentrality
    power = 1 - 2 * mean * (dof + 3 * noncentrality) / (3 * half_variance**2)
    dispersion = half_variance / mean**2
    correction = (power - 1) * (1 - 3 * power) * dispersion
    loc = 1 + power * dispersion * (power - 1 - (1 - power / 2) * correction)
    scale = power * math.sqrt(2 * dispersion) * (1 + correction / 2)
    return math.erfc((loc - (value / mean) ** power) / scale / math.sqrt(2)) / 2
