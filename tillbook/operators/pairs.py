"""Exact pairwise co-occurrence counts, such as the number of baskets containing two given items.

Enumerating a group's pairs is quadratic in its size, so only groups of bounded size are enumerated
directly. Large groups go through a prefix filter (Chaudhuri, Ganti and Kaushik, 2006). To find
pairs that share at least k groups, each member's groups are split into a suffix (its k - 1 largest)
and a prefix (the rest): a qualifying pair must share a group in both members' prefixes. Candidate
pairs are generated from the prefixes only, then checked against the suffixes. Counts remain exact
without enumerating the pairs of the largest groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import all_not_null, with_hash_prefix
from tillbook.operators.joins import join_null_safe
from tillbook.scratch import materialize, materialize_and_observe
from tillbook.session import tasks_sized_for

SMALL_GROUP_ROWS = 256
_PAIR_COLUMNS = ["a", "b"]


@dataclass(frozen=True)
class Groups:
    """The distinct members of `count` groups, split by group size.

    `small` has one sorted array of `members` per group. `large` has one row per `group` and
    `member`, where `group` sorts by size; it is None if there are no large groups.
    `small_pairs` is the number of pairs within the small groups.
    """

    small: DataFrame
    large: DataFrame | None
    count: int
    size_limit: int
    small_pairs: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        member_col: str,
        size_limit: int = SMALL_GROUP_ROWS,
    ) -> "Groups":
        """Group rows by `keys`, ignoring those with a null key or member."""
        with tasks_sized_for(df.sparkSession, df.count()):
            return cls._stored(df, keys, member_col, size_limit)

    @classmethod
    def _stored(
        cls, df: DataFrame, keys: Sequence[str], member_col: str, size_limit: int
    ) -> "Groups":
        # Count group sizes by hash, which is cheaper to shuffle than the keys. A collision can
        # only cause a small group to be treated as large, which still gives exact results.
        df = df.filter(all_not_null(*keys, member_col)).select(*keys, member_col)
        df = df.withColumn("_hash", F.xxhash64(*keys))
        large_hashes, large_hash_count = materialize_and_observe(
            df.groupBy("_hash").count().filter(F.col("count") > size_limit),
            F.count("*"),
        )
        large, large_count = None, 0
        if large_hash_count:
            membership_columns = [
                F.struct("count", *keys).alias("group"),
                F.col(member_col).alias("member"),
            ]
            large = materialize(
                df.join(large_hashes, "_hash").select(membership_columns).distinct()
            )
            large_count = large.select("group").distinct().count()
            df = df.join(large_hashes, "_hash", "left_anti")

        members = F.sort_array(F.collect_set(member_col)).alias("members")
        size = F.size("members").cast("long")
        small, (small_count, ordered_pair_count) = materialize_and_observe(
            df.groupBy(with_hash_prefix(*keys)).agg(members).select("members"),
            F.struct(F.count("*"), F.zeroifnull(F.sum(size * (size - 1)))),
        )
        return cls(
            small, large, small_count + large_count, size_limit, ordered_pair_count // 2
        )

    def per_member(self) -> DataFrame:
        """Return each `member` with the number of `groups` that contain it."""
        members = self.small.select(F.explode("members").alias("member"))
        if self.large is not None:
            members = members.unionByName(self.large.select("member"))
        return members.groupBy("member").agg(F.count("*").alias("groups"))

    def pairs(self, min_shared: int) -> DataFrame:
        """Return member pairs `a` < `b` whose count of `shared` groups is at least `min_shared`."""
        later_members = F.slice("members", F.col("position") + 2, F.size("members"))
        exploded = self.small.select(
            "members", F.posexplode("members").alias("position", "a")
        )
        cooccurrences = exploded.select("a", F.explode(later_members).alias("b"))
        with tasks_sized_for(self.small.sparkSession, self.small_pairs):
            if self.large is None:
                counts = _count_cooccurrences(cooccurrences)
            else:
                counts = self._count_with_large_groups(cooccurrences, min_shared)
            return materialize(counts.filter(F.col("shared") >= min_shared))

    def _count_with_large_groups(
        self, small_group_pairs: DataFrame, min_shared: int
    ) -> DataFrame:
        size_window = Window.partitionBy("member").orderBy(F.desc("group"))
        suffixes = materialize(
            self.large.withColumn("rank", F.row_number().over(size_window))
            .filter(F.col("rank") < min_shared)
            .drop("rank")
        )
        prefixes = self.large.join(suffixes, ["group", "member"], "left_anti")
        candidates = materialize(
            _count_cooccurrences(
                small_group_pairs.unionByName(
                    _generate_pairs_by_block(prefixes, self.size_limit)
                )
            )
        )

        suffix_lists = suffixes.groupBy("member").agg(F.collect_list("group"))
        suffix_a = F.col("aside_by_a")
        suffix_b = F.col("aside_by_b")
        # A group in one member's suffix already contains that member, so check only the other.
        other_member = F.when(
            F.array_contains(suffix_a, F.col("group")), F.col("b")
        ).otherwise(F.col("a"))
        suffix_matches = (
            candidates.join(suffix_lists.toDF("a", "aside_by_a"), "a")
            .join(suffix_lists.toDF("b", "aside_by_b"), "b")
            .withColumn("group", F.explode(F.array_union(suffix_a, suffix_b)))
            .select(*_PAIR_COLUMNS, "group", other_member.alias("member"))
            .join(self.large, ["group", "member"], "left_semi")
            .select(*_PAIR_COLUMNS, F.lit(1).alias("shared"))
        )
        return (
            candidates.unionByName(suffix_matches)
            .groupBy(_PAIR_COLUMNS)
            .agg(F.sum("shared").alias("shared"))
        )


def _count_cooccurrences(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy(_PAIR_COLUMNS).agg(F.count("*").alias("shared"))


def _generate_pairs_by_block(memberships: DataFrame, block_size: int) -> DataFrame:
    """Generate member pairs in large groups with a self-join keyed by group and block pair."""
    block_counts = memberships.groupBy("group").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    replicated = join_null_safe(memberships, block_counts, ["group"], "inner").select(
        "group",
        F.pmod(F.xxhash64("member"), "blocks"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        "member",
    )
    return (
        replicated.toDF("group", "row", "column", "a")
        .join(
            replicated.toDF("group", "column", "row", "b"), ["group", "row", "column"]
        )
        .filter(F.col("a") < F.col("b"))
        .select(_PAIR_COLUMNS)
    )
