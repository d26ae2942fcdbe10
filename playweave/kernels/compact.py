"""Block floating-point encoding: three bytes per component and one shared exponent per vector.

A float32 uses a byte for its exponent. Dot product precision is limited by the largest components,
so smaller ones can share their exponent: the error stays below 2**-23 of the largest component.
"""

import numpy as np

MANTISSA_BYTES = 3
FRACTION_BITS = 8 * MANTISSA_BYTES - 1
MIN_EXPONENT = -127


def packed_vector_size(dim: int) -> int:
    return 1 + MANTISSA_BYTES * dim


def pack_vectors(vectors: np.ndarray) -> np.ndarray:
    """Encode each vector as a row of bytes: the shared exponent, then little-endian mantissas."""
    if not np.isfinite(vectors).all():
        raise ArithmeticError("a vector is not finite; look for extreme confidences")
    num_vectors, dim = vectors.shape
    exponents = np.maximum(
        np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1], MIN_EXPONENT
    )
    quantized = np.rint(np.ldexp(vectors, FRACTION_BITS - exponents))
    mantissas = np.clip(
        quantized, 1 - 2**FRACTION_BITS, 2**FRACTION_BITS - 1
    ).astype("<i4", order="C")
    mantissa_bytes = mantissas.view(np.uint8).reshape(num_vectors, dim, 4)[
        :, :, :MANTISSA_BYTES
    ]
    biased_exponents = (exponents - MIN_EXPONENT).astype(np.uint8)
    return np.hstack(
        [biased_exponents, mantissa_bytes.reshape(num_vectors, MANTISSA_BYTES * dim)]
    )


def unpack_vectors(packed: np.ndarray) -> np.ndarray:
    """Decode packed bytes along the last axis into float64 vectors."""
    # Read each mantissa with its preceding byte; the shift drops that byte and sign-extends.
    words = np.lib.stride_tricks.sliding_window_view(packed, 4, axis=-1)[
        ..., ::MANTISSA_BYTES, :
    ]
    exponents = packed[..., :1].astype(np.int32) + (MIN_EXPONENT - FRACTION_BITS)
    return (words.view("<i4")[..., 0] >> 8) * np.ldexp(1.0, exponents)
