"""Read embeddings, whichever float type and length they have."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    greatest,
)


def is_valid_vector(name: str) -> Column:
    """Whether a vector has only finite components, of which one at least is not zero."""
    # NaN counts as the greatest of all numbers, so it cannot hide behind the maximum.
    extent = greatest(F.abs(array_min(name)), F.abs(array_max(name)))
    is_whole = array_size(array_compact(name)) == array_size(name)
    return is_whole & (extent > 0) & (extent < float("inf"))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles, with zeros appended to those that are shorter than `width`."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row times a power of two, so that nothing is rounded and no square can overflow."""
    _, exponent = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(matrix, -exponent)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to length one; a row of zeros stays as it is."""
    matrix = rescale_rows(matrix)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)
