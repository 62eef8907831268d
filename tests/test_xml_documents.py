"""XML documents under a schema, and misfiled elements.  The documents are made up for the tests."""

from lodestar.plans import order_documents
from lodestar.session import new_output_dir
from lodestar.sources.xml_documents import save_text

ORDERS = """<orders>
<order key="1" customer="5" date="2024-01-02T00:00:00"><line part="3" quantity="2" price="1.5" flag="A"/><line/></order>
<order key="2"><line quantity="0"/><line part="4" quantity="1"/></order>
<order customer="9"><line part="4"/></order>
<order key="3"/>
<order key="4"><line part="7" flag="X"/></order>
</orders>"""
CUSTOMERS = """<customers><customer key="8">
<year of="2022"><order key="1" date="2023-05-01T00:00:00" multiple="No">4,5</order></year>
<year of="2023"><order key="2" date="2023-06-01T00:00:00" multiple="No">4</order></year>
<year of="2024"><order key="3" date="2025-06-01T00:00:00" multiple="No"></order></year>
</customer></customers>"""


def test_one_bad_value_rejects_the_document(spark):
    out = new_output_dir(spark, "orders")
    save_text(spark, f"{out}/in/orders.xml", ORDERS)
    lines = order_documents.load_order_documents(spark, f"{out}/in", out).select("o_orderkey", "l_partkey", "l_quantity")
    assert sorted(map(tuple, lines.collect()), key=str) == [(1, 3, 2.0), (1, None, None)]
    rejected = spark.read.parquet(f"{out}/quarantine").collect()
    assert len(rejected) == 3 and {r["reason"] for r in rejected} == {"breaks the schema"}
    assert all(r["document"].startswith("<order") for r in rejected)


def test_orders_move_to_their_year(spark):
    out = new_output_dir(spark, "customers")
    save_text(spark, f"{out}/in/customers.xml", CUSTOMERS)
    rows = order_documents.repair_order_documents(spark, f"{out}/in", f"{out}/repaired")
    assert sorted(map(tuple, rows.drop("o_orderdate").collect())) == [
        (8, 2023, 1, "Yes", "4,5"), (8, 2023, 2, "No", "4"), (8, 2025, 3, "No", None)]
    text = "\n".join(r["value"] for r in spark.read.text(f"{out}/repaired").collect())
    assert text.count("<year") == 2 and 'of="2022"' not in text
