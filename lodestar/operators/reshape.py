"""Reshaping and nested data: pivots, grids, explodes and flattening."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pivot(df: DataFrame, index: Sequence[str], column: str, value: str, agg: str = "first",
          levels: Sequence | None = None) -> DataFrame:
    """Long to wide.  Give ``levels`` to skip the discovery job; values outside them are dropped."""
    fn = {"first": F.first, "sum": F.sum, "mean": F.avg, "max": F.max, "min": F.min, "count": F.count}[agg]
    return df.groupBy(*index).pivot(column, list(levels) if levels is not None else None).agg(fn(value))


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "variable",
            value: str = "value") -> DataFrame:
    """Wide to long (melt); value columns are cast to a common type."""
    return df.unpivot(list(ids), list(values), name, value)


def complete_grid(df: DataFrame, keys: Sequence[str], fill: dict | None = None, max_levels: int = 100_000) -> DataFrame:
    """Add the missing combinations of the keys' observed levels, filling other columns.

    Levels of every key but the first are discovered (bounded by ``max_levels``)
    and expanded with ``explode`` on the first key's distinct values.
    """
    keys = list(keys)
    grid = df.select(F.col(keys[0]).alias(keys[0])).distinct()
    for k in keys[1:]:
        levels = [r[0] for r in df.select(k).distinct().limit(max_levels + 1).collect()]
        if len(levels) > max_levels:
            raise ValueError(f"too many levels in {k}")
        grid = grid.withColumn(k, F.explode(F.array(*[F.lit(v) for v in levels]).cast(
            T.ArrayType(df.schema[k].dataType))))
    # Fresh column identities for the data side, since the grid was derived from it.
    data = df.select(*[F.col(c).alias(c) for c in df.columns])
    on = [grid[k].eqNullSafe(data[k]) for k in keys]
    out = grid.join(data, on, "left").select(*[grid[k] for k in keys], *[data[c] for c in df.columns if c not in keys])
    return out.na.fill(fill) if fill else out


def explode_delimited(df: DataFrame, col: str, sep: str, trim: bool = True) -> DataFrame:
    """One row per delimited item (``sep`` is a regular expression)."""
    items = F.split(F.col(col), sep)
    item = F.explode(F.transform(items, lambda x: F.trim(x)) if trim else items)
    return df.withColumn(col, item)


def explode_pairs(df: DataFrame, col: str, sep: str = ",", id_name: str = "id") -> DataFrame:
    """``id, k1, v1, k2, v2, ...`` records to one ``(id, key, value)`` row per pair."""
    parts = F.split(F.col(col), sep)
    n = (F.size(parts) - 1) / 2
    pairs = F.transform(F.sequence(F.lit(0), F.floor(n).cast("int") - 1),
                        lambda i: F.struct(parts[2 * i + 1].alias("key"), parts[2 * i + 2].alias("value")))
    return df.select(parts[0].alias(id_name), F.inline(F.when(n >= 1, pairs).otherwise(F.array().cast(
        "array<struct<key:string,value:string>>"))))


def flatten_structs(df: DataFrame, depth: int = 1, sep: str = "_") -> DataFrame:
    """Lift struct fields to top-level columns, ``depth`` levels deep, driven by the schema."""
    out = df
    for _ in range(depth):
        cols = []
        for f in out.schema.fields:
            if isinstance(f.dataType, T.StructType):
                cols += [F.col(f"`{f.name}`.`{s.name}`").alias(f"{f.name}{sep}{s.name}") for s in f.dataType.fields]
            else:
                cols.append(F.col(f"`{f.name}`"))
        out = out.select(*cols)
    return out


def normalize_records(df: DataFrame, record_path: Sequence[str], meta: Sequence[str] = ()) -> DataFrame:
    """Unnest arrays of arrays along ``record_path`` while carrying parent ``meta`` fields."""
    out = df
    current = None
    for step in record_path:
        src = F.col(step) if current is None else F.col(current)[step]
        name = f"__{step}"
        out = out.withColumn(name, F.explode(src))
        current = name
    return out.select(*meta, F.col(f"{current}.*"))


def zip_arrays(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Parallel arrays to one row per position."""
    return df.select(*keep, F.inline(F.arrays_zip(*[F.col(c) for c in cols])))


def expand_map(df: DataFrame, col: str, keys: Sequence[str] | None = None, fill=0) -> DataFrame:
    """Map column to ``(key, value)`` rows, or to chosen zero-filled columns."""
    if keys is None:
        return df.select(*[c for c in df.columns if c != col], F.explode(col).alias("key", "value"))
    return df.withColumns({k: F.coalesce(F.try_element_at(F.col(col), F.lit(k)), F.lit(fill)) for k in keys})


def count_flag_groups(df: DataFrame, prefixes: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Counts and shares of true flags in families of dotted boolean columns (``prefix.member``)."""
    frames = []
    for prefix in prefixes:
        members = [c for c in df.columns if c.startswith(prefix + ".")]
        flags = F.filter(F.array(*[F.when(F.col(f"`{m}`"), F.lit(m[len(prefix) + 1:])) for m in members]),
                         lambda x: x.isNotNull())
        long = df.select(*by, F.explode(flags).alias("member")).withColumn("family", F.lit(prefix))
        frames.append(long)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    counts = out.groupBy(*by, "family", "member").count()
    totals = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows")) if by else df.agg(F.count(F.lit(1)).alias("rows"))
    joined = counts.join(totals, list(by)) if by else counts.crossJoin(F.broadcast(totals))
    return joined.withColumn("share", F.col("count") / F.col("rows")).drop("rows")
