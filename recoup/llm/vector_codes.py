"""Scalar quantization of unit vectors to one byte per dimension, with bounds on pairwise distances.

Each code has a quantization ``error``: the distance between the decoded and the original unit vector. By the triangle
inequality, the distance between two original vectors differs from the decoded distance by at most the sum of their errors.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recoup.llm.columns import unflatten_bytes, flatten_bytes

MAX_CODE = 127

# Per-dimension upper bound on the float32 rounding error in the squared distance between two unit vectors.
ROUNDING_TOLERANCE = 2.0**-20


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix of L2-normalised rows, avoiding overflow."""
    matrix = (
        pc.list_flatten(vectors).cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    )
    return _normalise_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def encode(vectors: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the int8 code and quantization error for each row of a ``unit_vectors`` matrix."""
    quantized = np.rint(vectors / np.abs(vectors).max(axis=1, keepdims=True) * MAX_CODE)
    codes = unflatten_bytes(
        quantized.astype(np.int8).ravel(),
        np.arange(len(vectors) + 1) * vectors.shape[1],
    )
    return codes, np.linalg.norm(vectors - _normalise_rows(quantized), axis=1)


def decode(codes: pa.Array) -> np.ndarray:
    """Decode equal-length codes into float32 unit vectors."""
    return _normalise_rows(
        flatten_bytes(codes)[0].view(np.int8).reshape(len(codes), -1).astype(np.float32)
    )


def find_candidate_pairs(
    vectors: np.ndarray, errors: np.ndarray, threshold: float, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare each of the first ``window`` decoded vectors with the ``window`` vectors that follow it.

    Returns the left and right row indices of every pair whose true cosine similarity may reach ``threshold``, and a
    mask of the pairs that are guaranteed to reach it.
    """
    max_distance = math.sqrt(2 - 2 * threshold)
    tolerance = ROUNDING_TOLERANCE * vectors.shape[1]
    cosines = (vectors[:window] @ vectors.T).ravel()
    flat_indices = np.flatnonzero(
        cosines >= 1 - (max_distance + 2 * float(errors.max())) ** 2 / 2 - tolerance
    )
    left, right = np.divmod(flat_indices, len(vectors))
    in_window = (left < right) & (right <= left + window)
    left = left[in_window]
    right = right[in_window]
    squared_distances = 2 - 2 * cosines[flat_indices[in_window]].astype(float)
    error_bounds = errors[left] + errors[right]
    is_candidate = squared_distances - tolerance <= (max_distance + error_bounds) ** 2
    is_certain = (error_bounds < max_distance) & (
        squared_distances + tolerance <= (max_distance - error_bounds) ** 2
    )
    return left[is_candidate], right[is_candidate], is_certain[is_candidate]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
