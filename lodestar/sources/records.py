"""Readers for record-oriented text formats: fixed width, multi-record, XML, self-describing JSON.

Each reader declares its schema up front: a layout of names and widths, an
XML row tag with field types, or the metadata inside a JSON document.  Values
are sliced or read as text and converted with ``try_cast``, so a bad value
becomes null (and can be flagged) instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def slice_fields(line: Column, layout: Sequence[tuple[str, int]], start: int = 1,
                 types: dict[str, str] | None = None) -> list[Column]:
    """Columns for consecutive fixed-width fields, trimmed, blank ones null, names lower-cased, cast with ``try_cast``."""
    types = types or {}
    cols, pos = [], start
    for name, width in layout:
        raw = F.nullif(F.trim(F.substring(line, pos, width)), F.lit(""))
        value = raw.try_cast(types[name]) if name in types and types[name] != "string" else raw
        cols.append(value.alias(name.lower()))
        pos += width
    return cols


def read_fixed_width(spark: SparkSession, paths: str | list[str], layout: Sequence[tuple[str, int]],
                     types: dict[str, str] | None = None) -> DataFrame:
    """One row per line, one column per ``(name, width)`` layout entry."""
    lines = spark.read.text(paths)
    return lines.select(*slice_fields(F.col("value"), layout, 1, types))


def read_multi_record(spark: SparkSession, paths: str | list[str], tag_width: int,
                      layouts: dict[str, Sequence[tuple[str, int]]], keys: Sequence[str],
                      types: dict[str, str] | None = None) -> DataFrame:
    """Fixed-width files mixing record types, told apart by a leading tag field.

    The tag, not the line position, decides the record type, so files may be
    split anywhere.  The record types are full-outer-joined on ``keys``.
    """
    lines = spark.read.text(paths).select(F.substring("value", 1, tag_width).alias("__tag"), "value")
    frames = []
    for tag, layout in layouts.items():
        frames.append(lines.where(F.trim("__tag") == tag)
                      .select(*slice_fields(F.col("value"), layout, tag_width + 1, types)))
    keys = [k.lower() for k in keys]
    out = frames[0]
    for frame in frames[1:]:
        out = out.join(frame, keys, "full")
    return out


def read_xml_records(spark: SparkSession, paths: str | list[str], row_tag: str,
                     fields: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One row per ``row_tag`` element; ``fields`` are ``(source, name, type)``.

    A source starting with ``@`` is an attribute, anything else a child
    element.  Values are read as text (entities decoded) and converted with
    ``try_cast``; ``valid`` is false when a present value does not convert.
    """
    schema = T.StructType([T.StructField(("_" + s[1:]) if s.startswith("@") else s, T.StringType())
                           for s, _, _ in fields])
    raw = spark.read.format("xml").option("rowTag", row_tag).schema(schema).load(paths)
    cols, ok = [], F.lit(True)
    for source, name, dtype in fields:
        text = F.col(("_" + source[1:]) if source.startswith("@") else source)
        value = text if dtype == "string" else F.trim(text).try_cast(dtype)
        ok = ok & (text.isNull() | value.isNotNull())
        cols.append(value.alias(name))
    return raw.select(*cols, ok.alias("valid"))


_META_SCHEMA = T.StructType([
    T.StructField("meta", T.StructType([T.StructField("view", T.StructType([
        T.StructField("columns", T.ArrayType(T.StructType([T.StructField("name", T.StringType())])))]))])),
    T.StructField("data", T.ArrayType(T.ArrayType(T.StringType()))),
])


def read_self_describing_json(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows from positional ``data`` arrays, named by ``meta.view.columns`` (spaces become ``_``).

    Only the column names are collected; the rows stay distributed.  Values
    stay text.  Documents must share one column list.
    """
    docs = spark.read.schema(_META_SCHEMA).option("multiLine", True).json(paths)
    names = [r["name"] for r in docs.select(F.explode("meta.view.columns").alias("c"))
             .select("c.name").collect()]
    seen, unique = set(), []
    for n in names:
        if n not in seen:
            seen.add(n)
            unique.append(n)
    rows = docs.select(F.explode("data").alias("r"))
    return rows.select(*[F.col("r")[i].alias(n.replace(" ", "_")) for i, n in enumerate(unique)])
