"""User functions: per value, per row set, per batch, per group, mergeable aggregates, pipelines.

Pandas UDFs move data in Arrow batches; row-at-a-time Python is not offered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def short_frames(frames: Iterable[pd.DataFrame], rows: int = 32) -> Iterator[pd.DataFrame]:
    """Cut frames into short ones, for functions that make many rows or large objects of one row."""
    for frame in frames:
        for first in range(0, len(frame), rows):
            yield frame.iloc[first:first + rows]


def map_rows(df: DataFrame, fn: Callable[..., pd.Series], cols: Sequence[str], return_type: str,
             name: str = "result") -> DataFrame:
    """Apply a vectorized function of pandas Series (one per input column) to every row."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in cols]))


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """A function that turns a batch of rows into any number of output rows."""
    def run(batches):
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                setup: Callable[[], object] | None = None) -> DataFrame:
    """Per-partition function; ``setup`` runs once per task (load a model or automaton once)."""
    def run(batches):
        state = setup() if setup else None
        for pdf in batches:
            yield fn(pdf, state) if setup else fn(pdf)

    return df.mapInPandas(run, schema)


def map_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
               schema: str) -> DataFrame:
    """A function per group (each group must fit in one task's memory)."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def custom_aggregate(df: DataFrame, keys: Sequence[str], chunk: Callable[[pd.DataFrame], pd.DataFrame],
                     combine: Callable[[pd.DataFrame], pd.DataFrame], finalize: Callable[[pd.DataFrame], pd.DataFrame],
                     partial_schema: str, schema: str) -> DataFrame:
    """A mergeable three-step reduction: partial states per partition, merged per key, then finished.

    ``chunk`` maps a batch to partial states (with the key columns); ``combine``
    merges a key's partial states; ``finalize`` turns the merged state into the
    result.  Only partial states are shuffled, like a built-in aggregate.
    """
    def partial(batches):
        for pdf in batches:
            if len(pdf):
                yield chunk(pdf)

    states = df.mapInPandas(partial, partial_schema)
    return states.groupBy(*keys).applyInPandas(lambda pdf: finalize(combine(pdf)), schema)


def pipeline(df: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame] | None]) -> DataFrame:
    """Ordered DataFrame transforms; a ``None`` stage is skipped, so stages can be disabled."""
    out = df
    for stage in stages:
        if stage is not None:
            out = out.transform(stage)
    return out
