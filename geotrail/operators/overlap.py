"""Candidate generation for each member's top matches by shared groups, without self-joining large groups.

Small groups are self-joined directly. For large groups, a member gets one blocking key, called a *signature*, per
subset of their large groups. Anyone who shares exactly that subset with the member but is not a top candidate in its
block is outranked by those who are, since they share at least as many groups. The caller defines the ranking.

A member of many large groups has too many subsets, so their smallest groups are joined directly instead, whenever a
group has fewer members than the subsets it would add. No member therefore costs more than the cheaper strategy.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrail.operators.pairs import MEMBER_PAIR, find_common_groups, tiled_self_join
from geotrail.operators.ranking import top_n_per_key
from geotrail.operators.sequences import SkewAwareWindow
from geotrail.operators.skew import salted_fan_out, salted_join
from geotrail.settings import LARGE_GROUP_THRESHOLD
from geotrail.sources.scratch import checkpoint, stage

# A safe cap, since no group has 2**48 members.
_MAX_SIGNATURE_GROUPS = 48

# Takes all ``member, signature`` rows and returns ``member, other``: the top candidates in each row's block.
CandidateSelector = Callable[[DataFrame], DataFrame]


def find_overlap_candidates(
    memberships: DataFrame, min_shared: int, select_candidates: CandidateSelector
) -> DataFrame:
    """Return ``member, other, shared`` for every possible top match of a member, with exact shared-group counts.

    ``memberships`` must hold distinct ``member, group`` rows and is read several times.
    """
    large_group_sizes = stage(
        memberships.groupBy("group")
        .count()
        .where(F.col("count") > LARGE_GROUP_THRESHOLD.of(memberships.sparkSession))
    )
    if large_group_sizes.isEmpty():
        return _symmetrize_pair_counts(_count_shared_groups(memberships), min_shared)
    with_sizes = checkpoint(
        salted_join(memberships, large_group_sizes, ["group"], "left")
    )
    small_group_rows = with_sizes.where(F.isnull("count")).drop("count")
    large_group_rows = with_sizes.dropna()

    signature_groups = checkpoint(_select_signature_groups(large_group_rows))
    direct_probes = large_group_rows.join(
        signature_groups, ["member", "group"], "left_anti"
    ).select("group", F.col("member").alias("other"))
    direct_matches = salted_fan_out(
        large_group_rows, direct_probes, ["group"], LARGE_GROUP_THRESHOLD
    ).select("member", "other")
    candidates = (
        select_candidates(_build_signatures(signature_groups, min_shared))
        .union(direct_matches)
        .where(F.col("member") != F.col("other"))
    )
    large_group_pairs = candidates.select(
        F.least("member", "other"), F.greatest("member", "other"), F.lit(0)
    )
    total_shared = F.sum("shared").alias("shared")
    pairs = checkpoint(
        _count_shared_groups(small_group_rows)
        .union(large_group_pairs)
        .groupBy(MEMBER_PAIR)
        .agg(total_shared)
    )

    shared_large_groups = find_common_groups(
        pairs.select(MEMBER_PAIR), large_group_rows.drop("count")
    ).select(*MEMBER_PAIR, F.lit(1))
    return _symmetrize_pair_counts(
        pairs.union(shared_large_groups).groupBy(MEMBER_PAIR).agg(total_shared),
        min_shared,
    )


def make_top_n_selector(
    members: DataFrame, order_by: Sequence[str], limit: Column
) -> CandidateSelector:
    """Build a selector that takes the first ``limit`` members per signature, for a ranking common to all members.

    ``order_by`` and ``limit`` refer to columns of ``members``, which has one row per ``member``.
    """

    def select_top_n(signatures: DataFrame) -> DataFrame:
        ranked = (
            SkewAwareWindow.of(
                checkpoint(signatures.join(members, "member")), ["signature"], order_by
            )
            .numbered("seat")
            .rows
        )
        # Join on the bit length of the rank, so each lookup reads fewer than twice the rows it needs.
        rank_bit_length = F.length(F.bin("seat")).alias("digits")
        candidates = ranked.select(
            "signature", "seat", rank_bit_length, F.col("member").alias("other")
        )
        with_limits = checkpoint(
            signatures.join(members.select("member", limit.alias("wanted")), "member")
        )
        probes = with_limits.withColumn(
            "digits", F.explode(F.sequence(F.lit(1), F.length(F.bin("wanted"))))
        )
        matches = salted_fan_out(probes, candidates, ["signature", "digits"])
        return matches.where(F.col("seat") <= F.col("wanted")).select("member", "other")

    return select_top_n


def _select_signature_groups(large_group_rows: DataFrame) -> DataFrame:
    """Return ``member, group, larger``: each group used in a member's signatures, with that member's larger groups."""
    largest_first = [F.desc("count"), "group"]
    preceding_window = (
        Window.partitionBy("member")
        .orderBy(*largest_first)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = top_n_per_key(
        large_group_rows, ["member"], largest_first, _MAX_SIGNATURE_GROUPS, "place"
    )
    eligible_groups = ranked.where(F.pow(2, "place") <= F.col("count"))
    return eligible_groups.select(
        "member",
        "group",
        F.collect_list("group").over(preceding_window).alias("larger"),
    )


def _build_signatures(signature_groups: DataFrame, min_shared: int) -> DataFrame:
    """Return ``member, signature`` for each group plus each subset of its larger groups, omitting unshared signatures."""
    subset_masks = F.sequence(F.lit(0), F.pow(2, F.size("larger")).cast("bigint") - 1)
    groups = F.array_append(
        F.filter("larger", lambda _, index: F.getbit("subset", index) == 1),
        F.col("group"),
    )
    subsets = signature_groups.withColumn("subset", F.explode(subset_masks)).where(
        F.bit_count("subset") + 1 >= min_shared
    )
    signatures = checkpoint(
        subsets.select("member", groups.cast("string").alias("signature"))
    )
    shared_signatures = (
        signatures.groupBy("signature").count().where(F.col("count") > 1).drop("count")
    )
    return checkpoint(salted_join(signatures, shared_signatures, ["signature"]))


def _count_shared_groups(memberships: DataFrame) -> DataFrame:
    return (
        tiled_self_join(memberships, ["group"], "member")
        .groupBy(*MEMBER_PAIR)
        .agg(F.count("*").alias("shared"))
    )


def _symmetrize_pair_counts(pair_counts: DataFrame, min_shared: int) -> DataFrame:
    both_directions = F.stack(F.lit(2), *MEMBER_PAIR, *reversed(MEMBER_PAIR))
    return pair_counts.where(F.col("shared") >= min_shared).select(
        both_directions.alias("member", "other"), "shared"
    )
