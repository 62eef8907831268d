"""Joins Spark has no single operator for: as-of, radius and indicator joins.

The as-of join avoids the quadratic inequality join.  Left and right rows are
tagged and stacked, cut into (key, time bucket) partitions, and one ordered
window scan carries the latest right row forward.  A left row whose bucket has
no earlier right row takes the carry-in of the preceding buckets, computed on
a table with one row per key and bucket.  A hot key is therefore spread over
its time buckets instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.operators.closest import closest_names

MICROS_PER_DAY = 86_400_000_000
#: A little under the mean radius, so that cells of the radius join are never narrower than its distance.
EARTH_KM = 6_360.0


def time_units(df: DataFrame, col: str) -> tuple[Column, int]:
    """A monotone long for a date or timestamp column, and one day in its units."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col)).cast("long"), 1
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        epoch = F.lit("1970-01-01 00:00:00").cast(dtype.simpleString())
        return F.timestamp_diff("MICROSECOND", epoch, F.col(col)), MICROS_PER_DAY
    return F.col(col).cast("long"), 1


def asof_join(left: DataFrame, right: DataFrame, *, by: Sequence[str], left_time: str,
              right_time: str, direction: str = "backward", tolerance: int | None = None,
              prefer: Sequence[Column | str] = (), prefer_max: bool = True,
              right_cols: Sequence[str] | None = None, bucket_width: int | None = None) -> DataFrame:
    """Attach to every left row one right row with the same ``by`` keys.

    ``backward`` takes the latest right row with ``right_time <= left_time``;
    ``forward`` the earliest with ``right_time >= left_time``.  ``tolerance``
    (in the time column's units: days for dates, microseconds for timestamps)
    bounds the gap.  Among right rows at the chosen time the one with the
    greatest ``prefer`` values wins (the least with ``prefer_max=False``);
    remaining ties go to the greatest right row.  The right row is carried
    whole, so its fields never mix across rows.  Every left row is kept, with
    nulls when unmatched; null keys or times never match.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    by = list(by)
    right_cols = list(right_cols) if right_cols is not None else [c for c in right.columns if c not in by]
    lt, day = time_units(left, left_time)
    rt, _ = time_units(right, right_time)
    width = bucket_width or (day if day > 1 else 7)
    sign = 1 if direction == "backward" else -1

    def keys_present(df: DataFrame) -> Column:
        ok = F.col("__t").isNotNull()
        for k in by:
            ok = ok & F.col(k).isNotNull()
        return ok

    left_cols = left.columns
    left_t = left.withColumn("__t", lt)
    matchable = left_t.where(keys_present(left_t))
    unmatchable = left_t.where(~keys_present(left_t))

    # One right row per (key, time): the preferred one, decided by an aggregate.
    pick = F.max if prefer_max else F.min
    pref_cols = [F.col(p) if isinstance(p, str) else p for p in prefer]
    pref = F.struct(*pref_cols, *[F.col(c) for c in right_cols]) if pref_cols else \
        F.struct(*[F.col(c) for c in right_cols])
    right_t = right.withColumn("__t", rt)
    right_t = (right_t.where(keys_present(right_t))
               .groupBy(*by, "__t").agg(pick(F.struct(pref.alias("p"),
                                                      F.struct(*[F.col(c) for c in right_cols]).alias("r")))
                                        .alias("__best"))
               .select(*by, (F.col("__t") * sign).alias("__o"), F.col("__best.r").alias("__r")))
    r_type = right_t.schema["__r"].dataType
    l_type = _struct_of(left_t, left_cols)

    # Scan order: along time in the match direction, right rows before left
    # rows at equal times.
    stacked = (
        right_t.select(*by, "__o", F.lit(0).alias("__tag"), "__r",
                       F.lit(None).cast(l_type).alias("__l"))
        .unionByName(matchable.select(*by, (F.col("__t") * sign).alias("__o"), F.lit(1).alias("__tag"),
                                      F.lit(None).cast(r_type).alias("__r"),
                                      F.struct(*[F.col(c) for c in left_cols]).alias("__l")))
        .withColumn("__b", F.floor(F.col("__o") / F.lit(width)))
    )
    scan = Window.partitionBy(*by, "__b").orderBy("__o", "__tag").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    right_here = F.when(F.col("__tag") == 0, F.struct(F.col("__o").alias("o"), F.col("__r").alias("r")))
    left_rows = (stacked.withColumn("__m", F.last(right_here, ignorenulls=True).over(scan))
                 .where(F.col("__tag") == 1).select(*by, "__b", "__o", "__l", "__m"))

    # Carry-in: the last right row of the nearest earlier bucket of the same key,
    # found by a scan over one row per (key, bucket).
    last_per_bucket = (right_t.withColumn("__b", F.floor(F.col("__o") / F.lit(width)))
                       .groupBy(*by, "__b")
                       .agg(F.max(F.struct(F.col("__o").alias("o"), F.col("__r").alias("r"))).alias("__last"))
                       .withColumn("__kind", F.lit(1)))
    markers = (matchable.select(*by, F.floor(F.col("__t") * sign / F.lit(width)).alias("__b")).distinct()
               .withColumn("__last", F.lit(None).cast(last_per_bucket.schema["__last"].dataType))
               .withColumn("__kind", F.lit(0)))
    earlier = Window.partitionBy(*by).orderBy("__b", "__kind").rowsBetween(Window.unboundedPreceding, -1)
    carry = (markers.unionByName(last_per_bucket)
             .withColumn("__c", F.last("__last", ignorenulls=True).over(earlier))
             .where(F.col("__kind") == 0).select(*by, "__b", "__c"))
    joined = left_rows.join(carry, [*by, "__b"], "left")
    chosen = F.coalesce(F.col("__m"), F.col("__c"))
    if tolerance is not None:
        chosen = F.when(F.abs(F.col("__o") - chosen["o"]) <= F.lit(tolerance), chosen)
    matched = joined.select(*[F.col("__l")[c].alias(c) for c in left_cols],
                            *[chosen["r"][c].alias(c) for c in right_cols])
    rest = unmatchable.select(*left_cols, *[F.lit(None).cast(right.schema[c].dataType).alias(c)
                                            for c in right_cols])
    return matched.unionByName(rest)


def _struct_of(df: DataFrame, cols: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, df.schema[c].dataType, True) for c in cols])


def join_with_indicator(left: DataFrame, right: DataFrame, on: Sequence[str],
                        how: str = "left", name: str = "_merge") -> DataFrame:
    """Join and mark each row ``both``, ``left_only`` or ``right_only``."""
    lmark, rmark = "__in_left", "__in_right"
    joined = left.withColumn(lmark, F.lit(True)).join(right.withColumn(rmark, F.lit(True)), list(on), how)
    flag = (F.when(F.col(lmark) & F.col(rmark), "both")
            .when(F.col(lmark), "left_only").otherwise("right_only"))
    return joined.withColumn(name, flag).drop(lmark, rmark)


def join_inner(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    return left.join(right, list(on), "inner")


def join_left(left: DataFrame, right: DataFrame, on: Sequence[str], indicator: bool = False) -> DataFrame:
    """Left join (duplicates multiply); ``indicator`` adds ``_merge`` = both or left_only."""
    return join_with_indicator(left, right, on, "left") if indicator else left.join(right, list(on), "left")


def join_full(frames: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """N-way full outer join on shared keys (``coalesce``-d by Spark's using-join)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, list(on), "full")
    return out


def align(left: DataFrame, right: DataFrame, key: str, op: str | None = None,
          cols: Sequence[str] | None = None) -> DataFrame:
    """Full join on an explicit key; with ``op`` combine same-named columns (``+ - * /``), missing as null."""
    joined = left.alias("l").join(right.alias("r"), key, "full")
    if op is None:
        return joined
    ops = {"+": lambda a, b: a + b, "-": lambda a, b: a - b, "*": lambda a, b: a * b,
           "/": lambda a, b: F.try_divide(a, b)}
    shared = cols or [c for c in left.columns if c in right.columns and c != key]
    return joined.select(key, *[ops[op](F.col(f"l.{c}"), F.col(f"r.{c}")).alias(c) for c in shared])


def join_theta(left: DataFrame, right: DataFrame, on: Sequence[str], condition: Column,
               how: str = "inner") -> DataFrame:
    """Equality on ``on`` plus a residual condition (written on aliases ``l`` and ``r``)."""
    l, r = left.alias("l"), right.alias("r")
    eq = None
    for k in on:
        e = F.col(f"l.{k}") == F.col(f"r.{k}")
        eq = e if eq is None else eq & e
    return l.join(r, eq & condition if eq is not None else condition, how)


def join_semi(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    return left.join(right.select(*on), list(on), "left_semi")


def join_anti(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    return left.join(right.select(*on), list(on), "left_anti")


def join_radius(points: DataFrame, sites: DataFrame, km: float, *, lat: str = "lat", lon: str = "lon",
                site_lat: str = "site_lat", site_lon: str = "site_lon") -> DataFrame:
    """Point-site pairs strictly within ``km`` great-circle distance, without a cross join.

    Places are put on the sphere in three dimensions and into cubes ``km`` wide, so cells do not
    narrow near the poles or end at the date line.  A site is copied to its cube and the 26 around
    it; the join is an equi-join on the cube and the exact distance is the residual filter.
    """
    from lodestar.functions.geo import haversine_km

    def cube(la: Column, lo: Column) -> list[Column]:
        phi, theta = F.radians(la), F.radians(lo)
        axes = [F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi)]
        return [F.floor(axis * (EARTH_KM / km)) for axis in axes]

    around = F.sequence(F.lit(-1), F.lit(1))
    copies = sites
    for axis, cell in zip(("__x", "__y", "__z"), cube(F.col(site_lat), F.col(site_lon))):
        copies = copies.withColumn("__step", F.explode(around)).withColumn(axis, cell + F.col("__step")).drop("__step")
    placed = points.withColumns(dict(zip(("__x", "__y", "__z"), cube(F.col(lat), F.col(lon)))))
    return (placed.join(copies, ["__x", "__y", "__z"])
            .where(haversine_km(F.col(lat), F.col(lon), F.col(site_lat), F.col(site_lon)) < km)
            .drop("__x", "__y", "__z"))


def join_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Add the columns of ``groups`` to the rows of the same keys; null is a key like any other."""
    named = groups.select(*[F.col(c).alias(f"__{c}" if c in keys else c) for c in groups.columns])
    on = [F.col(key).eqNullSafe(F.col(f"__{key}")) for key in keys]
    return df.join(named, on, how).drop(*[f"__{key}" for key in keys])


def join_fuzzy(left: DataFrame, right: DataFrame, left_col: str, right_col: str, k: int = 1) -> DataFrame:
    """Best ``k`` right names per left name by normalized Levenshtein similarity, whatever the case.

    Every right name counts: none is skipped for lack of a common part.
    """
    names = [df.select(F.col(col).alias(own), F.lower(col).alias("name")).where("name is not null").distinct()
             for df, col, own in ((left, left_col, "__l"), (right, right_col, "__r"))]
    best = closest_names(names[0], names[1], k).drop("rank")
    spelled = (best.join(names[0], "name").drop("name")
               .join(names[1].withColumnRenamed("name", "match"), "match"))
    top = Window.partitionBy("__l").orderBy(F.col("score").desc(), "__r")
    return (spelled.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k)
            .select(F.col("__l").alias(left_col), F.col("__r").alias(f"match_{right_col}"), "score", "rank"))
