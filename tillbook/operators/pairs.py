"""Exact co-occurrence counts of frequent item pairs, for groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    xxhash64,
)

from tillbook.operators.frames import alias_columns, union_all
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import checkpoint_rows, staged

# Groups up to this size generate pairs directly; larger ones are pruned, then split into lists of about this size.
LIST_SIZE = 256

# An item in at most this many groups has its co-occurring items counted in one list, shorter than this times `LIST_SIZE`.
RARE_GROUPS = 1024


def frequent_pairs(
    members: DataFrame, min_groups: int, list_size: int = LIST_SIZE, min_pct: int = 0
) -> DataFrame:
    """Find item pairs that co-occur in at least `min_groups` groups and `min_pct` percent of the rarer item's groups.

    `members` has the non-null columns `group` and `item` and may contain duplicates. The result has `item_a`
    < `item_b`, the number of groups containing both (`shared`) and each (`groups_a`, `groups_b`), and the
    total group count (`all_groups`). Items below minimum support cannot qualify and are pruned before pairing.
    """
    distinct_members = checkpoint_rows(members.select("group", "item").distinct())
    is_large = col("group_size") > list_size
    num_groups, num_large_groups = (
        _group_sizes(distinct_members).agg(count("*"), count_if(is_large)).first()
    )
    if num_large_groups:
        eligible_items = staged(
            distinct_members.groupBy("item")
            .count()
            .filter(col("count") >= min_groups)
            .select("item")
        )
        eligible_members = lookup(
            distinct_members, eligible_items, "item", row_id="group", how="inner"
        )
        sized_members = lookup(
            distinct_members,
            staged(_group_sizes(eligible_members).filter(is_large)),
            "group",
            row_id="item",
        )
    else:
        sized_members = distinct_members.withColumn(
            "group_size", lit(None).cast("long")
        )
    item_counts = sized_members.groupBy("item").agg(
        *alias_columns(groups="count(*)", in_large="count(group_size)")
    )
    min_support = f"greatest({min_groups:d}, ({min_pct:d} * groups + 99) div 100)"
    item_counts = item_counts.selectExpr(
        "item", "groups", f"greatest({min_support} - in_large, 1) as needed_in_small"
    )
    frequent_items = staged(item_counts.filter(col("groups") >= min_groups))
    members = lookup(sized_members, frequent_items, "item", row_id="group", how="inner")

    if num_large_groups:
        partial_counts = _partial_pair_counts(
            members, num_large_groups, min_groups, list_size
        )
    else:
        partial_counts = _pairs_in_small_groups(members)

    pairs = partial_counts.groupBy("item_a", "item_b").agg(
        *alias_columns(shared="sum(shared)")
    )
    pairs = pairs.filter(col("shared") >= min_groups)
    for side, other_side in (("a", "b"), ("b", "a")):
        counts = frequent_items.selectExpr(
            f"item as item_{side}", f"groups as groups_{side}"
        )
        items = distinct_members.selectExpr(f"item as item_{side}")
        pairs = lookup(
            pairs, counts, f"item_{side}", row_id=f"item_{other_side}", keys_like=items
        )
    pairs = pairs.filter(f"100 * shared >= {min_pct:d} * least(groups_a, groups_b)")
    return pairs.withColumn("all_groups", lit(num_groups).cast("long"))


def _group_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("group").agg(*alias_columns(group_size="count(*)"))


def _pairs_in_small_groups(members: DataFrame) -> DataFrame:
    """Return partial counts that sum to the exact count of every pair reaching its rarer item's support threshold.

    Nearly all pairs co-occur only once, by chance. A rare item's co-occurring items are therefore shuffled
    as lists, and only those that appear at least `needed_in_small` times become rows. Common items are
    few, so their pairs are generated directly.
    """
    # Collecting lists sorts by the grouping key, and a leading numeric hash compares far faster than a struct.
    groups = members.groupBy(xxhash64("group"), "group")
    item_lists = groups.agg(
        *alias_columns(
            rarest_first="sort_array(collect_list(struct(groups, item, needed_in_small)))"
        )
    )
    item_suffixes = (
        item_lists.withColumn("items", col("rarest_first.item"))
        .selectExpr(
            "items",
            "posexplode(slice(rarest_first, 1, size(items) - 1)) as (place, rarer)",
        )
        .selectExpr("rarer.*", "slice(items, place + 2, size(items)) as others")
    )
    is_rare = col("groups") <= RARE_GROUPS
    by_item = item_suffixes.filter(is_rare).groupBy(
        "item", *alias_columns(needed="int(needed_in_small)")
    )
    cooccurrences = by_item.agg(
        *alias_columns(others="sort_array(flatten(collect_list(others)))")
    )
    # In a sorted list, a qualifying run has equal values `needed` - 1 apart. The first match counts as `needed`, the rest as 1.
    positions_expr = "filter(sequence(0, size(others) - 1), n -> others[n] = get(others, n + needed - 1))"
    counts_expr = f"transform({positions_expr}, n -> struct(others[n], if(others[n] = get(others, n - 1), 1L, needed)))"
    partial_counts = union_all(
        [
            cooccurrences.selectExpr(
                "item", f"inline({counts_expr}) as (other, shared)"
            ),
            item_suffixes.filter(~is_rare).selectExpr(
                "item", "explode(others) as other", "1L as shared"
            ),
        ]
    )
    return partial_counts.selectExpr(
        "least(item, other) as item_a", "greatest(item, other) as item_b", "shared"
    )


def _partial_pair_counts(
    sized_members: DataFrame, num_large_groups: int, min_groups: int, list_size: int
) -> DataFrame:
    """Return partial counts that sum to the exact count of every pair that can reach `min_groups`.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each item's `min_groups` - 1 largest
    groups are deferred during candidate generation. A qualifying pair still co-occurs in its smallest
    shared group, so no pair is missed, while a very large group is deferred for all its items and
    generates no candidates. The deferred groups are then checked only for the candidate pairs.
    """
    large_group_members = sized_members.filter("group_size is not null")
    largest_first = Window.partitionBy("item").orderBy(desc("group_size"), "group")
    ranked = large_group_members.withColumn("place", row_number().over(largest_first))
    deferred = staged(ranked.filter(col("place") < min_groups).select("group", "item"))

    partial_counts = union_all(
        [
            _pairs_in_small_groups(sized_members.filter("group_size is null")),
            _pairs_in_tiles(
                large_group_members.join(deferred, ["group", "item"], "left_anti"),
                list_size,
            ),
        ]
    )
    pair_counts = partial_counts.groupBy("item_a", "item_b").agg(
        *alias_columns(shared="sum(shared)")
    )
    candidates = checkpoint_rows(
        pair_counts.filter(col("shared") + num_large_groups >= min_groups)
    )
    probes = union_all(
        lookup(
            candidates,
            deferred.toDF("group", join_key),
            join_key,
            row_id=other_col,
            how="inner",
        ).selectExpr("item_a", "item_b", "group", f"{other_col} as item")
        for join_key, other_col in (("item_a", "item_b"), ("item_b", "item_a"))
    )
    verified = (
        probes.join(large_group_members, ["group", "item"], "left_semi")
        .select("item_a", "item_b", "group")
        .distinct()
    )
    return union_all(
        [candidates, verified.selectExpr("item_a", "item_b", "1L as shared")]
    )


def _pairs_in_tiles(members: DataFrame, list_size: int) -> DataFrame:
    """Pair the remaining items of large groups with a blocked self-join, distributing block pairs across tasks."""
    blocks = (
        members.withColumn("lists", expr(f"ceil(group_size / {list_size})"))
        .groupBy(
            "group", "lists", *alias_columns(list_no="pmod(xxhash64(item), lists)")
        )
        .agg(*alias_columns(items="collect_list(item)"))
    )
    left = blocks.selectExpr(
        "group",
        "list_no as i",
        "explode(sequence(list_no, lists - 1)) as j",
        "items as ones",
    )
    right = blocks.selectExpr(
        "group", "explode(sequence(0, list_no)) as i", "list_no as j", "items as others"
    )
    return (
        left.join(right.hint("merge"), ["group", "i", "j"])
        .selectExpr("i = j as same_list", "explode(ones) as one", "others")
        .selectExpr("same_list", "one", "explode(others) as other")
        .filter("not same_list or one < other")
        .selectExpr(
            "least(one, other) as item_a",
            "greatest(one, other) as item_b",
            "1L as shared",
        )
    )
