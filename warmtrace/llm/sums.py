"""Adding up vectors that tasks compute, with a result that does not depend on how the rows are split among them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

_FIXED_POINT_SCALE = 2.0**24


def quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2**-24. Those add up exactly, in any order, as long as the sums stay below 2**29."""
    return np.rint(values.astype(np.float64) * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE


def sum_vectors(
    rows: DataFrame,
    vectors: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Add up the vectors that each task makes of its batches. They meet in a shuffle, and only the sum is collected."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sum(vectors(batches), np.zeros(size))
        yield pa.record_batch({"place": np.flatnonzero(own), "value": own[own != 0]})

    parts = rows.mapInArrow(of_task, "place long, value double")
    total = np.zeros(size)
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
