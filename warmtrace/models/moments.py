"""Column means, minima, maxima and co-moments: the sufficient statistics for scaling and linear models.

Each task summarises its Arrow batches with one matrix product per batch, and only the summaries are shuffled and
merged. With SQL aggregates, 22 columns would need 253 separate covariance buffers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from warmtrace.functions.statistics import CONSTANT_SPAN
from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

_SUMMARY_COLUMN = "_summary"
_MAX_OPEN_GROUPS = 4096
_MERGE_TASKS = 64


@dataclass(frozen=True)
class Moments:
    """Summary statistics for ``n`` rows. ``scatter`` holds the summed cross-products of deviations from ``mean``."""

    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of a non-empty matrix."""
        # Shift by the first row to avoid losing precision when values share a large offset.
        offsets = matrix - matrix[0]
        center = offsets.mean(axis=0)
        offsets -= center
        return cls(
            len(matrix),
            matrix[0] + center,
            matrix.min(axis=0),
            matrix.max(axis=0),
            offsets.T @ offsets,
        )

    def __add__(self, other: Moments) -> Moments:
        """Merge the summaries of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n),
        )

    def __getitem__(self, columns: slice) -> Moments:
        """Return the moments for a slice of the columns."""
        column_stats = self.mean[columns], self.low[columns], self.high[columns]
        return Moments(self.n, *column_stats, self.scatter[columns, columns])

    @property
    def varies(self) -> np.ndarray:
        """A boolean mask of the non-constant columns."""
        return self.high - self.low > CONSTANT_SPAN

    def to_bytes(self) -> bytes:
        """Serialise the summary to a single binary value for shuffling."""
        return np.concatenate(
            [[self.n], self.mean, self.low, self.high, self.scatter.ravel()]
        ).tobytes()

    @classmethod
    def from_bytes(cls, payload: bytes, n_cols: int) -> Moments:
        """Deserialise a summary of ``n_cols`` columns."""
        values = np.frombuffer(payload)
        stats = values[1:].reshape(-1, n_cols)
        return cls(int(values[0]), stats[0], stats[1], stats[2], stats[3:])


def as_doubles(names: Iterable[str]) -> list[Column]:
    """Cast the named columns to double for ``to_matrix``."""
    return [expr(f"double(`{name}`) as `{name}`") for name in names]


def to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert numeric Arrow columns to a NumPy matrix. The columns must not contain nulls."""
    return np.array([values.to_numpy() for values in columns], float).T


def _accumulate_moments(totals: dict, key: object, moments: Moments) -> None:
    totals[key] = totals[key] + moments if key in totals else moments


def _merge_summaries(
    parts: Iterable[tuple[tuple, Moments]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Merge a task's summaries by group, flushing whenever the buffer reaches ``_MAX_OPEN_GROUPS`` groups."""
    totals: dict[tuple, Moments] = {}

    def flush() -> pa.RecordBatch:
        rows = [
            dict(zip(schema.names, (*key, moments.to_bytes())))
            for key, moments in totals.items()
        ]
        totals.clear()
        return pa.RecordBatch.from_pylist(rows, schema)

    for key, moments in parts:
        _accumulate_moments(totals, key, moments)
        if len(totals) >= _MAX_OPEN_GROUPS:
            yield flush()
    yield flush()


def _summarize(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[tuple[tuple, Moments]]:
    for batch in batches:
        matrix = to_matrix(batch.columns[len(by) :])
        if not by:
            yield (), Moments.of(matrix)
            continue
        indexed_keys = pa.table(batch.select(by)).append_column(
            "_row", [np.arange(len(batch))]
        )
        groups = indexed_keys.group_by(by, use_threads=False).aggregate(
            [("_row", "list")]
        )
        for key, row_indices in zip(
            zip(*(groups[name].to_pylist() for name in by)), groups["_row_list"]
        ):
            yield key, Moments.of(matrix[row_indices.values.to_numpy()])


def _deserialize_summaries(
    batches: Iterable[pa.RecordBatch], n_cols: int
) -> Iterator[tuple[tuple, Moments]]:
    for batch in batches:
        for *key, payload in zip(*(values.to_pylist() for values in batch.columns)):
            yield tuple(key), Moments.from_bytes(payload, n_cols)


def _summarize_partitions(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pre-aggregate each partition to one summary per group. The input must have no missing values."""
    schema = StructType([df.schema[name] for name in by]).add(_SUMMARY_COLUMN, "binary")
    arrow_schema, by = to_arrow_schema(schema), list(by)
    numeric_df = df.select(*by, *as_doubles(columns))
    return numeric_df.mapInArrow(
        lambda batches: _merge_summaries(_summarize(batches, by), arrow_schema), schema
    )


def collect_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Collect moments for a whole DataFrame, or for a few groups such as the train and test splits.

    A fixed number of tasks merges the summaries first, so the data sent to the driver does not grow with the input.
    """
    summaries = _summarize_partitions(df, by, columns)
    n_cols = len(columns)
    arrow_schema = to_arrow_schema(summaries.schema)
    shuffled = summaries.repartition(spark_partition_id() % _MERGE_TASKS)
    merged = shuffled.mapInArrow(
        lambda batches: _merge_summaries(
            _deserialize_summaries(batches, n_cols), arrow_schema
        ),
        summaries.schema,
    )
    totals: dict[tuple, Moments] = {}
    for *key, payload in merged.collect():
        _accumulate_moments(totals, tuple(key), Moments.from_bytes(payload, n_cols))
    return totals


def apply_to_moments(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    solve: Callable[[dict[tuple, Moments]], list[dict]],
    schema: str,
    parts: Sequence[str] = (),
) -> DataFrame:
    """Compute moments for any number of groups and apply ``solve`` to each, producing rows that match ``schema``.

    ``solve`` receives one summary per value of ``parts``. Input rows are not shuffled: each task emits one summary
    per group in its partition. This is cheapest when a group's rows are co-located, as in a feature table.
    """
    output_schema = StructType(
        [df.schema[name] for name in by] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)
    n_cols = len(columns)

    def solve_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, Moments] = {}
        for key, moments in _deserialize_summaries(batches, n_cols):
            _accumulate_moments(totals, key[len(by) :], moments)
        yield pa.RecordBatch.from_pylist(
            [dict(zip(by, key), **row) for row in solve(totals)], arrow_schema
        )

    summaries = _summarize_partitions(df, [*by, *parts], columns)
    return summaries.groupBy(*by).applyInArrow(solve_group, output_schema)
