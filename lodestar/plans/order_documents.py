"""Orders as XML documents: loading them under a schema, and repairing misfiled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.xml_documents import read_valid_documents, refile, save_text, write_documents

ORDER_SCHEMA = ("_key long, _customer long, _date string, "
                "line array<struct<_part: long, _quantity: double, _price: double, _flag: string>>")
ORDER_XSD = """<?xml version="1.0" encoding="UTF-8"?>
<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema">
  <xs:simpleType name="quantity">
    <xs:restriction base="xs:double"><xs:minExclusive value="0"/></xs:restriction>
  </xs:simpleType>
  <xs:simpleType name="flag">
    <xs:restriction base="xs:string">
      <xs:enumeration value="A"/><xs:enumeration value="N"/><xs:enumeration value="R"/>
    </xs:restriction>
  </xs:simpleType>
  <xs:element name="order">
    <xs:complexType>
      <xs:sequence>
        <xs:element name="line" minOccurs="0" maxOccurs="unbounded">
          <xs:complexType>
            <xs:attribute name="part" type="xs:long"/>
            <xs:attribute name="quantity" type="quantity"/>
            <xs:attribute name="price" type="xs:double"/>
            <xs:attribute name="flag" type="flag"/>
          </xs:complexType>
        </xs:element>
      </xs:sequence>
      <xs:attribute name="key" type="xs:long" use="required"/>
      <xs:attribute name="customer" type="xs:long"/>
      <xs:attribute name="date" type="xs:dateTime"/>
    </xs:complexType>
  </xs:element>
</xs:schema>
"""
CUSTOMER_SCHEMA = ("_key long, year array<struct<_of: int, `order`: "
                   "array<struct<_VALUE: string, _date: string, _key: long, _multiple: string>>>>")


def load_order_documents(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """One row per line of every order document that satisfies the schema.

    Documents that break it go to ``out_dir/quarantine`` with a reason.
    """
    save_text(spark, f"{out_dir}/order.xsd", ORDER_XSD)
    accepted, rejected = read_valid_documents(spark, path, "order", ORDER_SCHEMA, f"{out_dir}/order.xsd")
    rejected.write.parquet(f"{out_dir}/quarantine")
    lines = accepted.select("_key", "_customer", F.col("_date").cast("timestamp_ntz").alias("date"), F.explode("line").alias("line"))
    return lines.select(F.col("_key").alias("o_orderkey"), F.col("_customer").alias("o_custkey"), F.col("date").alias("o_orderdate"),
                        F.col("line._part").alias("l_partkey"), F.col("line._quantity").alias("l_quantity"),
                        F.col("line._price").alias("l_extendedprice"), F.col("line._flag").alias("l_returnflag"))


def repair_order_documents(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """File every order under the year of its date, say whether it has several parts, and list the orders.

    Reads one document per customer from ``path`` and writes the repaired ones to ``out_path``.
    """
    def corrected(order):
        several = F.coalesce(F.contains(order["_VALUE"], F.lit(",")), F.lit(False))
        return order.withField("_multiple", F.when(several, "Yes").otherwise("No"))

    documents = spark.read.format("xml").option("rowTag", "customer").schema(CUSTOMER_SCHEMA).load(path)
    filed = refile(F.col("year"), "order", "_of", lambda order: F.year(order["_date"].cast("timestamp_ntz")))
    repaired = documents.withColumn("year", F.transform(filed, lambda year: F.struct(
        year["_of"].alias("_of"), F.transform(year["order"], corrected).alias("order"))))
    write_documents(repaired, out_path, "customer")
    years = (spark.read.format("xml").option("rowTag", "customer").schema(CUSTOMER_SCHEMA).load(out_path)
             .select("_key", F.explode("year").alias("year")))
    orders = years.select("_key", F.col("year._of").alias("year"), F.explode("year.order").alias("order"))
    return orders.select(F.col("_key").alias("o_custkey"), "year", F.col("order._key").alias("o_orderkey"),
                         F.col("order._date").cast("timestamp_ntz").alias("o_orderdate"),
                         F.col("order._multiple").alias("multiple"), F.nullif("order._VALUE", F.lit("")).alias("parts"))
