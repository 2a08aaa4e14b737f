"""Exact integer matrix multiplication using float32 arithmetic and a residue number system.

float32 represents integers exactly only up to 2^24. The matrices are therefore multiplied modulo a few small primes,
which keeps every sum in that range, and the exact products are reconstructed with the Chinese remainder theorem.
Residues and mixed-radix digits are kept between -p/2 and p/2, so the result is signed.
See Garner, "The residue number system", 1959.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

# The largest primes below 256. Their product is large enough to represent every 64-bit integer uniquely.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)

# The sum of this many residue products, plus one term per previous digit, stays below 2^24.
_TERMS_PER_BATCH = 1024


def select_primes(left: np.ndarray, right: np.ndarray) -> Sequence[int]:
    """Select enough primes to represent all inner products, which are bounded by the product of the largest norms."""
    bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
    )
    if not bound < 2.0**63 * (1 - 1e-9):
        raise ValueError("The scores may not fit 64 bits; choose a smaller scale.")
    # One factor of 2 covers the sign; the other allows for rounding leaving a digit just outside its range.
    return next(
        PRIMES[:count]
        for count in range(1, len(PRIMES) + 1)
        if math.prod(PRIMES[:count]) > 4 * bound
    )


def _centered_mod(values: np.ndarray, prime: int) -> np.ndarray:
    return values - prime * np.rint(values / prime)


def to_residues(matrix: np.ndarray, primes: Sequence[int]) -> np.ndarray:
    """Reduce an integer-valued matrix modulo each prime, returning a float32 array indexed by (prime, row, column)."""
    return np.stack(
        [_centered_mod((matrix % prime).astype(np.float32), prime) for prime in primes]
    )


def exact_inner_products(
    left: np.ndarray, right: np.ndarray, primes: Sequence[int]
) -> np.ndarray:
    """Compute the int64 inner product of every left row with every right row. Both inputs come from `to_residues`."""
    digits = []
    place_values = [math.prod(primes[:i]) for i in range(len(primes))]
    for prime, place_value, left_residues, right_residues in zip(
        primes, place_values, left, right
    ):
        # digit = (product - previous digits) / place value. It is cheaper to divide the left rows than the products.
        inverse = pow(place_value, -1, prime)
        left_residues = _centered_mod(left_residues * inverse, prime)
        coefficients = (
            math.remainder(-value * inverse % prime, prime) for value in place_values
        )
        digit = sum(
            prev_digit * coefficient
            for prev_digit, coefficient in zip(digits, coefficients)
        )
        for start in range(0, left_residues.shape[1], _TERMS_PER_BATCH):
            batch = slice(start, start + _TERMS_PER_BATCH)
            digit = _centered_mod(
                digit + left_residues[:, batch] @ right_residues[:, batch].T, prime
            )
        digits.append(digit)
    products = 0
    for prime, digit in zip(reversed(primes), reversed(digits)):
        products = products * prime + digit.astype(np.int64)
    return products
