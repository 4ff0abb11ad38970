"""Physical plan checks that guard report performance on large tables."""

import re

import pytest

from dewline.catalog import QUERIES
from dewline.operators.decode import decode_messages
from dewline.operators.enrich import enrich
from dewline.sources.archive import load
from tests.comparing import physical_plan

REPORT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if re.search("dashboard|climate|rooms|quality", query.__module__)
]


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_cross_joins_single_partition_sorts_and_python_udfs(
    spark, awkward_archive, name
):
    plan = physical_plan(QUERIES[name](spark, awkward_archive))
    assert not re.findall(
        r"CartesianProduct|NestedLoop|Python|Pandas|Arrow|Sort .*\n.*SinglePartition",
        plan,
    )


def test_decoding_and_enrichment_do_not_shuffle(spark, awkward_archive):
    assert "Exchange" not in physical_plan(
        enrich(decode_messages(load(spark, awkward_archive, "topic_messages")))
    )


def test_single_day_view_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_archive
):
    plan = physical_plan(QUERIES["single_day_view"](spark, awkward_archive))
    assert "LessThanOrEqual(measured_at," in plan.partition("PushedFilters: ")[2]
    assert "ingested_at" not in plan
