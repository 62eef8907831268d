"""Projection, filtering and cleaning of columns, as native expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None,
            rename: dict[str, str] | None = None, dtype: type | None = None,
            positions: Sequence[int] | None = None) -> DataFrame:
    """Select by name, position or type; drop and rename in one projection."""
    cols = list(df.columns)
    if positions is not None:
        cols = [cols[i] for i in positions]
    if keep is not None:
        cols = [c for c in keep]
    if dtype is not None:
        cols = [c for c in cols if isinstance(df.schema[c].dataType, dtype)]
    if drop:
        cols = [c for c in cols if c not in set(drop)]
    rename = rename or {}
    return df.select(*[F.col(f"`{c}`").alias(rename.get(c, c)) for c in cols])


def derive(df: DataFrame, exprs: dict[str, Column | str]) -> DataFrame:
    """Add or replace columns in one projection; strings are SQL expressions.  Use ``F.try_divide`` for ratios."""
    return df.withColumns({k: (F.expr(v) if isinstance(v, str) else v) for k, v in exprs.items()})


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where the predicate is true (null counts as false); stays a pushed-down filter."""
    return df.where(predicate)


def is_finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != float("inf"))


def period_end(start: str) -> str:
    """The exclusive end of a partial date: ``2016`` -> ``2017-01-01``, ``2016-05`` -> ``2016-06-01``."""
    parts = start.split("-")
    if len(parts) == 1:
        return f"{int(parts[0]) + 1:04d}-01-01"
    if len(parts) == 2:
        y, m = int(parts[0]), int(parts[1])
        return f"{y + (m == 12):04d}-{(m % 12) + 1:02d}-01"
    import datetime as dt
    return (dt.date.fromisoformat(start[:10]) + dt.timedelta(days=1)).isoformat()


def _period_start(value: str) -> str:
    parts = value.split("-")
    return {1: f"{value}-01-01", 2: f"{value}-01"}.get(len(parts), value)


def time_slice(df: DataFrame, ts: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows from the start of ``start`` to the end of ``end`` (partial dates such as ``2016-05``).

    Written as a half-open range on the raw column so Parquet can skip row groups.
    """
    col = F.col(ts)
    dtype = df.schema[ts].dataType.simpleString()
    cond = F.lit(True)
    if start:
        cond = cond & (col >= F.lit(_period_start(start)).cast(dtype))
    if end:
        cond = cond & (col < F.lit(period_end(end)).cast(dtype))
    return df.where(cond)


def coerce(df: DataFrame, types: dict[str, str], formats: dict[str, str] | None = None) -> DataFrame:
    """Bulk cast; values that do not convert become null (``try_cast``, ``try_to_timestamp``)."""
    formats = formats or {}
    out = {}
    for c, t in types.items():
        if t in ("timestamp", "timestamp_ntz", "date") and c in formats:
            v = F.try_to_timestamp(F.col(c), F.lit(formats[c]))
            out[c] = F.to_date(v) if t == "date" else v.cast(t)
        else:
            out[c] = F.col(c).try_cast(t)
    return df.withColumns(out)


def assign_where(df: DataFrame, col: str, cases: Sequence[tuple[Column | str, Column | object]],
                 default: Column | object | None = None) -> DataFrame:
    """CASE expression: the first true condition's value; ``default`` (or the current value) otherwise."""
    expr = None
    for cond, value in cases:
        c = F.expr(cond) if isinstance(cond, str) else cond
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(c, v) if expr is None else expr.when(c, v)
    fallback = default if isinstance(default, Column) else (F.lit(default) if default is not None else
                                                             (F.col(col) if col in df.columns else F.lit(None)))
    return df.withColumn(col, expr.otherwise(fallback) if expr is not None else fallback)


def recode(df: DataFrame, col: str, mapping: dict, unmatched: str = "keep") -> DataFrame:
    """Map values through a literal map; unmatched values are kept or nulled."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    mapped = m[F.col(col)]
    return df.withColumn(col, F.coalesce(mapped, F.col(col)) if unmatched == "keep" else mapped)


def set_levels(df: DataFrame, col: str, levels: Sequence[str], rename: dict | None = None) -> DataFrame:
    """Declare category levels: other values become null; adds ``<col>_level`` (0-based order)."""
    out = recode(df, col, rename, "keep") if rename else df
    arr = F.array(*[F.lit(v) for v in levels])
    pos = F.array_position(arr, F.col(col))
    return out.withColumns({col: F.when(pos > 0, F.col(col)), f"{col}_level": F.when(pos > 0, pos - 1).cast("int")})


def drop_missing(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None,
                 axis: str = "rows") -> DataFrame:
    """Drop rows with any/all nulls, or (``axis='columns'``) columns that are entirely null."""
    if axis == "rows":
        return df.na.drop(how=how, subset=list(subset) if subset else None)
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]).first()
    return df.select(*[F.col(f"`{c}`") for c in df.columns if counts[c] > 0])


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace null, NaN and infinite values per column with constants."""
    out = {}
    for c, v in values.items():
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            out[c] = F.when(is_finite(col), col).otherwise(F.lit(v))
        else:
            out[c] = F.coalesce(col, F.lit(v))
    return df.withColumns(out)


def bin_values(df: DataFrame, col: str, edges_or_n: Sequence[float] | int, right: bool = True,
               labels: Sequence[str] | None = None, name: str | None = None) -> DataFrame:
    """Explicit edges or n equal-width bins (from min to max); right-closed by default, like ``pd.cut``.

    With n bins the lowest edge is widened by 0.1% of the range so the
    minimum falls in the first bin.  Values outside the edges get null.
    """
    name = name or f"{col}_bin"
    x = F.col(col)
    if isinstance(edges_or_n, int):
        n = edges_or_n
        stats = df.agg(F.min(x).alias("__lo"), F.max(x).alias("__hi"))
        width = (F.col("__hi") - F.col("__lo")) / n
        lo = F.col("__lo") - (F.col("__hi") - F.col("__lo")) * 0.001 if right else F.col("__lo")
        idx = F.ceil(F.try_divide(x - F.col("__lo"), width)) - 1 if right else F.floor(F.try_divide(x - F.col("__lo"), width))
        idx = F.least(F.greatest(idx, F.lit(0)), F.lit(n - 1))
        out = df.crossJoin(F.broadcast(stats)).withColumn(name, F.when(x.isNotNull() & (x >= lo), idx.cast("int")))
        out = out.drop("__lo", "__hi")
    else:
        edges = list(edges_or_n)
        expr = None
        for i in range(len(edges) - 1):
            a, b = edges[i], edges[i + 1]
            cond = (x > a) & (x <= b) if right else (x >= a) & (x < b)
            expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
        out = df.withColumn(name, expr.cast("int") if expr is not None else F.lit(None).cast("int"))
    if labels:
        out = out.withColumn(name, F.element_at(F.array(*[F.lit(s) for s in labels]), F.col(name) + 1))
    return out


def bin_quantiles(df: DataFrame, col: str, q: int, name: str | None = None) -> DataFrame:
    """Equal-frequency bins from exact quantile edges; equal values share a bin."""
    probs = [i / q for i in range(1, q)]
    edges = df.agg(F.percentile(F.col(col), probs).alias("__e"))
    name = name or f"{col}_qbin"
    # The bin is the number of inner edges strictly below the value.
    idx = F.size(F.filter("__e", lambda e: e < F.col(col)))
    return df.crossJoin(F.broadcast(edges)).withColumn(name, F.when(F.col(col).isNotNull(), idx)).drop("__e")


def winsorize(df: DataFrame, col: str, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Clip to the ``lo`` and ``hi`` quantiles (linear interpolation)."""
    q = df.agg(F.percentile(F.col(col), [lo, hi]).alias("__q"))
    clipped = F.least(F.greatest(F.col(col), F.col("__q")[0]), F.col("__q")[1])
    return df.crossJoin(F.broadcast(q)).withColumn(col, clipped).drop("__q")


def flag_thresholds(df: DataFrame, rules: dict[str, Sequence[tuple[float, str]]], default: str = "other",
                    suffix: str = "_band") -> DataFrame:
    """Band label per cell from contiguous per-column bands ``[(upper_bound, label), ...]`` (ascending)."""
    out = {}
    for c, bands in rules.items():
        expr = None
        for upper, label in bands:
            expr = F.when(F.col(c) < upper, F.lit(label)) if expr is None else expr.when(F.col(c) < upper, F.lit(label))
        out[c + suffix] = F.when(F.col(c).isNull(), F.lit(None)).otherwise(
            expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))
    return df.withColumns(out)
