"""Figures in filed documents against the facts table."""

import datetime as dt

import pytest

from lodestar.plans import disclosures
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_audit_matches_sql(spark, data_dir, name):
    root = f"{data_dir}/{name}"
    assert_matches_sql(disclosures.audit_tagged_facts_job(spark, root), disclosures.TAGGED_FACTS_SQL, root)


def test_announced_assets_of_tables_in_tables(spark):
    # Made-up releases for the test.
    def table(*rows):
        return "<table>" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows) + "</table>"

    small = table(["Highlights in billions"], ["Total assets", "2.8"])
    large = table(["(in Millions, shares in thousands)", "now"], ["Total assets under care", "9"], ["", "TOTAL&nbsp; assets (1) ", "$", "2,764.5", "1"],
                  ["Total assets", "5"])
    docs = {"a": small + large, "b": "<table><tr><td>Total assets 7" + large + "</td></tr></table>", "c": "none",
            "d": table(["Total assets", "$", "-"]), "e": table(["x", "1", "2", "3"]) + table(["total assets", "12,000"])}
    found = disclosures.announced_assets(spark.createDataFrame(list(docs.items()), "accession_number string, html string"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "a": (2_764_500_000.0, 1_000_000), "b": (2_764_500_000.0, 1_000_000), "d": (None, 1), "e": (12_000.0, 1)}


def test_every_release_is_checked(spark, data_dir):
    found = disclosures.check_announced_assets_job(spark, f"{data_dir}/sf0.1").toPandas()
    docs = spark.read.parquet(f"{data_dir}/sf0.1/filing_docs.parquet").where("doc_type = 'EX-99.1'")
    assert sorted(found["accession_number"]) == sorted(r[0] for r in docs.select("accession_number").collect())
    known = found.dropna(subset=["announced", "reported"])
    assert len(known) > 500 and 0.9 < known["agrees"].mean() < 1
    assert {d.month for d in found["period_end"].dropna()} == {3, 6, 9, 12} and found["period_end"].iloc[0] > dt.date(2022, 1, 1)
