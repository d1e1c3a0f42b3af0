"""Conversions between the Arrow batches that tasks receive and the arrays that trees work on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ordertide.operators.trees import prediction_interval

SCORES_SCHEMA = "prediction DOUBLE, lower_bound DOUBLE, upper_bound DOUBLE, tree_predictions ARRAY<DOUBLE>"


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Equally long lists of doubles as the rows of a matrix. Nulls become NaN."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive values cut into lists of the given lengths. An empty list becomes null."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.ravel(values), mask=pa.array(lengths == 0)
    )


def scores(values: np.ndarray, level: float, detailed: np.ndarray) -> pa.StructArray:
    """The ``SCORES`` of rows with these tree values. Only ``detailed`` rows keep the values themselves."""
    lower, upper = prediction_interval(values, level)
    return pa.StructArray.from_arrays(
        [
            values.mean(axis=1),
            lower,
            upper,
            to_list_array(values[detailed], detailed * values.shape[1]),
        ],
        names=["prediction", "lower_bound", "upper_bound", "tree_predictions"],
    )
