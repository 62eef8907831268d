"""Search through the stored mail index."""

import pytest

from lodestar.plans import mail_search
from lodestar.session import new_output_dir
from lodestar.sources.tables import read_table
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_search_matches_sql(spark, data_dir, name):
    root = f"{data_dir}/{name}"
    found = mail_search.search_mail(spark, root)
    assert found.count() > 0
    assert_matches_sql(found, mail_search.SEARCH_MAIL_SQL, root)


def test_later_searches_read_their_own_postings(spark, sf001):
    index = new_output_dir(spark, "mail-index")
    mail_search.build_mail_index(read_table(spark, sf001, "mail"), index)
    used = mail_search.word_postings(spark, index, ["gas"]).select("*", "_metadata.file_path")
    folders = {row["file_path"].split("shelf=")[1].split("/")[0] for row in used.collect()}
    plan = used._jdf.queryExecution().executedPlan().toString()
    assert len(folders) == 1 and f"shelf#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    both = mail_search.search_mail_index(spark, index, ["gas", "power"])
    assert 0 < both.count() < mail_search.search_mail_index(spark, index, ["gas"]).count()
    assert mail_search.search_mail_index(spark, index, ["nosuchword"]).count() == 0
