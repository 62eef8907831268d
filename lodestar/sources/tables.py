"""Declared schemas of the landed tables and a loader that uses them.

Reading with a declared schema skips inference, keeps types stable across
files and lets Parquet prune columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lodestar.session import ship_package

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "weblog": _schema(("line", _S), ("source_file", _S), ("ingest_ts", _TS)),
    "trips": _schema(
        ("vendorid", _I), ("lpep_pickup_datetime", _TS), ("lpep_dropoff_datetime", _TS),
        ("store_and_fwd_flag", _S), ("ratecodeid", _I), ("pickup_longitude", _D),
        ("pickup_latitude", _D), ("dropoff_longitude", _D), ("dropoff_latitude", _D),
        ("passenger_count", _I), ("trip_distance", _D), ("fare_amount", _D), ("extra", _D),
        ("mta_tax", _D), ("tip_amount", _D), ("tolls_amount", _D), ("total_amount", _D),
        ("payment_type", _I), ("trip_type", _I)),
    "bike_trips": _schema(
        ("trip_id", _L), ("duration", _L), ("start_date", _TS), ("start_station", _S),
        ("start_terminal", _I), ("end_date", _TS), ("end_station", _S), ("end_terminal", _I),
        ("bike_id", _I), ("subscriber_type", _S), ("zip_code", _S)),
    "stations": _schema(
        ("station_id", _I), ("name", _S), ("lat", _D), ("long", _D), ("dock_count", _I),
        ("landmark", _S), ("installation", _S)),
    "trades": _schema(
        ("trade_date", _DT), ("firm", _S), ("symbol", _S), ("side", _S), ("quantity", _L),
        ("price", _D), ("exec_ts", _TS)),
    "quotes": _schema(
        ("ts", _TS), ("symbol", _S), ("bid", _D), ("ask", _D), ("bid_size", _L), ("ask_size", _L)),
    "filings": _schema(
        ("accession_number", _S), ("cik", _L), ("company_name", _S), ("form_type", _S),
        ("items", _S), ("file_date", _DT), ("report_date", _DT), ("acceptance_ts", _TS),
        ("size_bytes", _L), ("doc_count", _I), ("primary_doc", _S)),
    "facts": _schema(
        ("cik", _L), ("accn", _S), ("tag", _S), ("unit", _S), ("val", _D), ("fy", _I),
        ("fp", _S), ("form", _S), ("start_date", _DT), ("end_date", _DT), ("filed", _DT),
        ("frame", _S), ("segment", _S)),
    "failures": _schema(
        ("system", _S), ("item", _S), ("failure_observation", _S), ("repair_time", _D)),
    "mail": _schema(("path", _S), ("content", _S)),
    "products": _schema(
        ("package", _S), ("product_name", _S), ("type", _S), ("vendor_name", _S),
        ("demo_url", _S), ("category", _S), ("exploit_category", _S), ("key_features", _S),
        ("vendor_id", _S), ("description", _S), ("supplier_price", _D), ("selling_price", _D)),
    "risks": _schema(
        ("industry", _S), ("sample_count", _I), ("firm_count_us", _S), ("cause_pct", _D),
        ("cause_ref_specific", _S), ("exploit_category", _S)),
    "filing_docs": _schema(("accession_number", _S), ("doc_type", _S), ("html", _S)),
    "bundle_templates": _schema(
        ("template_id", _L), ("industry", _S),
        ("rating_range", T.ArrayType(_schema(("lower_value", _D), ("threshold_value", _D), ("rating_threshold_type", _S)))),
        ("result_packages", T.ArrayType(_schema(("package_price", _D), ("product_refs", T.ArrayType(_S)),
                                                ("result_package_type", _S))))),
    "client_profiles": _schema(("client_id", _L), ("industry", _S), ("scaled_rating", _D), ("maturity_rating", _D)),
    "region": _schema(("r_regionkey", _I), ("r_name", _S)),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
        ("c_mktsegment", _S)),
    "supplier": _schema(
        ("s_suppkey", _L), ("s_name", _S), ("s_nationkey", _I), ("s_acctbal", _D)),
    "part": _schema(
        ("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S), ("p_size", _I),
        ("p_retailprice", _D)),
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
        ("o_orderdate", _TS), ("o_orderpriority", _S)),
    "lineitem": _schema(
        ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
        ("l_quantity", _D), ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D),
        ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", _TS)),
    "events": _schema(
        ("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S), ("value", _D),
        ("props", _S)),
    "documents": _schema(
        ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
    "embeddings": _schema(
        ("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I)),
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
    "benchmark": _schema(("item_id", _L), ("text", _S)),
    "labels": _schema(("doc_id", _L), ("quality", _I), ("toxic", _I)),
    "conversations": _schema(
        ("conv_id", _L), ("turn", _L), ("role", _S), ("text", _S)),
}


def table_path(root: str, name: str) -> str:
    """Location of a landed table: ``<root>/<name>.parquet`` (a file or a folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema."""
    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
