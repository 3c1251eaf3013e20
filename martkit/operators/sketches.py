"""Bounded-memory summaries: heavy hitters with mergeable Misra-Gries counters.

Each task folds its rows, one Arrow batch at a time, into at most ``k``
counters; the per-task summaries (at most ``k`` rows each) are then added up
by a Spark aggregation. Every estimate is a lower bound of the true count and
falls short by at most N / (k + 1), where N is the number of rows summarised.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count from all."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summaries(keys: Sequence[str], k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = None
        for batch in batches:
            if batch.empty:
                continue
            exact = batch.groupby(list(keys), dropna=False).size()
            merged = exact if summary is None else summary.add(exact, fill_value=0)
            summary = _reduce(merged.astype("int64"), k)
        if summary is not None and len(summary):
            out = summary.rename("est").reset_index()
            out.columns = [*keys, "est"]
            yield out
    return run


def heavy_hitters(df: DataFrame, keys: Sequence[str], k: int = 2000) -> DataFrame:
    """Lower-bound counts of the frequent key combinations of ``df``, one pass.

    Returns ``(*keys, est)`` for every combination still holding a counter.
    """
    fields = [df.schema[c] for c in keys]
    schema = T.StructType([*fields, T.StructField("est", T.LongType())])
    partial = df.select(*keys).mapInPandas(_summaries(keys, k), schema)
    return partial.groupBy(*keys).agg(F.sum("est").alias("est"))
