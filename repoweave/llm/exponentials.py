"""Fast ``exp`` implementations for ``float32`` arrays, using basic arithmetic.

NumPy vectorises ``exp`` only on some CPUs. On others, including ARM, it takes longer than all the matrix
multiplications of a small network combined. The two portable implementations write the integer power of two
directly into the exponent bits of the result. All implementations work in place and require contiguous input.
"""

import platform
from collections.abc import Callable

import numpy as np

Exponential = Callable[[np.ndarray], np.ndarray]

# Inputs are clipped to this magnitude so that sums of many results neither overflow nor underflow.
MAX_EXP_INPUT = 40

_LOG2_E = np.float32(np.log2(np.e))
_MANTISSA_BITS = 23
_EXPONENT_BIAS = 127

# Adding this rounds a float32 to the nearest integer and leaves that integer in the low mantissa bits.
_ROUNDING_BIAS = np.float32(1.5 * 2**_MANTISSA_BITS)

# Polynomial interpolating 2 ** x at the five Chebyshev nodes on [-1/2, 1/2], highest degree first.
_CHEBYSHEV_NODES = np.cos(np.pi * (np.arange(5) + 0.5) / 5) / 2
_COEFFICIENTS = np.polyfit(_CHEBYSHEV_NODES, 2**_CHEBYSHEV_NODES, 4).astype(np.float32)

_CACHE_BLOCK_SIZE = 1 << 15


def select_exp_implementation(fallback: Exponential) -> Exponential:
    """Return NumPy's ``exp`` on x86, where it is fastest and most accurate, and ``fallback`` elsewhere."""
    return (
        native_exp_in_place if platform.machine() in ("x86_64", "AMD64") else fallback
    )


def native_exp_in_place(values: np.ndarray) -> np.ndarray:
    """Compute ``exp`` in place using NumPy's implementation."""
    return np.exp(values.clip(-MAX_EXP_INPUT, MAX_EXP_INPUT, out=values), out=values)


def exp_in_place(values: np.ndarray) -> np.ndarray:
    """Approximate ``exp`` in place with a relative error below 1e-5."""
    flat_values = values.clip(-MAX_EXP_INPUT, MAX_EXP_INPUT, out=values).reshape(-1)
    for start in range(0, len(flat_values), _CACHE_BLOCK_SIZE):
        block = flat_values[start : start + _CACHE_BLOCK_SIZE]
        block *= _LOG2_E
        biased_integers = block + _ROUNDING_BIAS
        result = biased_integers - _ROUNDING_BIAS
        block -= result
        np.multiply(block, _COEFFICIENTS[0], out=result)
        for coefficient in _COEFFICIENTS[1:-1]:
            result += coefficient
            result *= block
        result += _COEFFICIENTS[-1]
        exponents = biased_integers.view(np.int32)
        exponents <<= _MANTISSA_BITS
        np.add(result.view(np.int32), exponents, out=block.view(np.int32))
    return values


def rough_exp_in_place(values: np.ndarray) -> np.ndarray:
    """Approximate ``exp`` by linear interpolation between powers of two (Schraudolph, 1999); up to 6.2% too high."""
    values.clip(-MAX_EXP_INPUT, MAX_EXP_INPUT, out=values)
    values *= _LOG2_E * 2**_MANTISSA_BITS
    np.add(
        values.astype(np.int32),
        _EXPONENT_BIAS << _MANTISSA_BITS,
        out=values.view(np.int32),
    )
    return values
