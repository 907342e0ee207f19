"""Statistical tests of whether a string was drawn uniformly at random from its encoding's alphabet."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

_ALPHANUMERIC = digits + ascii_uppercase + ascii_lowercase
# Alphabets of common key and token encodings, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "lower_base32": "234567" + ascii_lowercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": "+/" + _ALPHANUMERIC,
    "base64url": "-_" + _ALPHANUMERIC,
}
# Characters in descending order of frequency in words, names and paths, used to sort each alphabet.
_FREQUENCY_ORDER = "etaoinsr_-/lcdhupmfgbywvkxjqz" + digits + ascii_uppercase + "+"
_ALPHABETS_BY_FREQUENCY = {
    name: sorted(alphabet, key=_FREQUENCY_ORDER.index)
    for name, alphabet in ALPHABETS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, if any.

    A token with no digits or no letters is treated as a word or number and returns None.
    """
    characters = set(token)
    if characters.isdisjoint(digits) or not any(map(str.isalpha, characters)):
        return None
    return next(
        (name for name, alphabet in ALPHABETS.items() if characters.issubset(alphabet)),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the Bonferroni-corrected p-value across all tests. A small value indicates a non-random token."""
    alphabet = ALPHABETS[encoding]
    symbols = [alphabet.index(character) for character in token]
    # Binning by frequency rank groups common letters together, so rare letters don't cancel out their excess.
    ranks = [_ALPHABETS_BY_FREQUENCY[encoding].index(character) for character in token]
    p_values = [
        uniformity_test(sequence, len(alphabet)) for sequence in (symbols, ranks)
    ]
    p_values += [runs_test(symbols, len(alphabet)), serial_test(symbols)]
    return min(1.0, len(p_values) * min(p_values))


def uniformity_test(symbols: Sequence[int], alphabet_size: int) -> float:
    """Run Pearson's chi-squared test, binning adjacent symbols so each bin has an expected count of about four."""
    n_bins = max(2, min(alphabet_size, len(symbols) // 4))
    observed, bin_widths = (
        Counter(symbol * n_bins // alphabet_size for symbol in group)
        for group in (symbols, range(alphabet_size))
    )
    statistic = sum(
        count**2 * alphabet_size / (bin_widths[bin_id] * len(symbols))
        for bin_id, count in observed.items()
    ) - len(symbols)
    return chi_squared_tail(statistic, n_bins - 1)


def runs_test(symbols: Sequence[int], alphabet_size: int) -> float:
    """Test whether the number of runs in the alphabet's lower and upper halves is consistent with a fair coin."""
    n_trials = len(symbols) - 1
    n_transitions = sum(
        (2 * prev < alphabet_size) != (2 * curr < alphabet_size)
        for prev, curr in pairwise(symbols)
    )
    return _two_sided_p_value(
        max(abs(2 * n_transitions - n_trials) - 1, 0) / math.sqrt(n_trials)
    )


def serial_test(symbols: Sequence[int]) -> float:
    """Test the symbols for circular lag-1 autocorrelation."""
    count = len(symbols)
    mean = sum(symbols) / len(symbols)
    centred = [symbol - mean for symbol in symbols]
    sum_of_squares = sum(value * value for value in centred)
    correlation = (
        sum(prev * curr for prev, curr in pairwise([centred[-1], *centred]))
        / sum_of_squares
        if sum_of_squares
        else 1.0
    )
    return _two_sided_p_value(abs(correlation * (count - 1) + 1) / math.sqrt(count - 2))


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability, using the finite series for integer degrees of freedom."""
    half_statistic = statistic / 2
    if half_statistic <= 0:
        return 1.0
    powers = (dof % 2 / 2 + step for step in range(dof // 2))
    series = sum(
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(half_statistic)))


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(z_score / math.sqrt(2))
