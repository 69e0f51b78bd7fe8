"""Query plans scale to large tables: column pruning, few shuffles and no row-by-row processing."""

import re
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.support import get_physical_plan, sample_folder, tuples
from tillbook import catalog
from tillbook.model.star import Star
from tillbook.operators import pairs
from tillbook.session import settings


def get_query_plan(session, query_name: str, mode: str = "simple") -> str:
    return get_physical_plan(
        catalog.get_queries()[query_name](session, sample_folder("sf0.001")), mode
    )


def test_report_scan_prunes_unused_columns(spark):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(spark, "payment_mix", "formatted")
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "ingest_seq",
        "transaction_id",
        "total_amount",
        "payment_method",
    ]


def test_enrichment_shuffles_sales_once_when_product_dimension_is_small(spark):
    assert (
        get_query_plan(spark, "enrich_transactions").count("Exchange hashpartitioning")
        == 1
    )


def test_infrequent_items_are_pruned_before_pair_generation(spark):
    members_df = spark.range(2000).selectExpr(
        "id % 2 as group", "if(id < 4, id div 2, id) as item"
    )
    with mock.patch.object(
        pairs, "_pairs_in_small_groups", wraps=pairs._pairs_in_small_groups
    ) as pairs_spy:
        result_df = pairs.frequent_pairs(members_df, min_groups=2)
    assert pairs_spy.call_args.args[0].count() == 4
    assert tuples(result_df.select("item_a", "item_b", "shared", "all_groups")) == [
        (0, 1, 2, 2)
    ]


def test_hot_key_detection_samples_once_for_all_dimensions(cluster):
    star = Star.from_parquet(cluster, sample_folder("sf0.001"))
    dataframe_cls = type(star.sales)
    with mock.patch.object(
        dataframe_cls, "sample", autospec=True, side_effect=dataframe_cls.sample
    ) as sample_spy:
        plan = get_physical_plan(star.fact_sales)
    assert sample_spy.call_count == 1 and "map(" not in plan


@pytest.mark.parametrize("name", ["rfm_scores", "loyalty_tier_performance"])
def test_global_rankings_avoid_single_partition_shuffle(cluster, name):
    assert "SinglePartition" not in get_query_plan(cluster, name)
