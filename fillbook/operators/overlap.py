"""An exact set-similarity self-join that avoids pairing all sets that share a token.

Two sets *overlap* if they share at least ``t = max(min_shared, ceil(larger size / one_in))`` tokens.
Four steps reduce the work without introducing false negatives:

1. Tokens that occur in only one set are ignored. Sets that are then equivalent form one *profile*,
   so a group of exact duplicates is compared only once.
2. With each set's tokens ordered from rare to common, overlapping sets still share ``t - d`` tokens
   after each drops its last ``d`` (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006). The
   most frequent tokens are therefore never used as join keys.
3. If the remaining tokens are hashed into ``t - d - 1`` buckets, two shared tokens land in the same one.
   Candidates are therefore joined on a *signature* of two tokens from one bucket, which unrelated sets
   rarely share even when every individual token is frequent.
4. Sets that share a frequent signature are not expanded into pairs. They form a *dense cluster*, whose
   overlaps are counted tile by tile (see ``crowds``).
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.operators.components import connected_components
from fillbook.operators.crowds import (
    DENSE_LINKS_SCHEMA,
    find_dense_links,
    tile_dense_sets,
)
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.operators.ordered import ordered_groups, row_number
from fillbook.operators.rows import empty_df
from fillbook.runtime import materialize, materialize_and_aggregate


class Overlaps(NamedTuple):
    """Overlaps between sets, grouped by profile.

    ``members`` maps each set ``id`` to its ``profile``, identified by its lowest set id. ``twins`` counts the
    other sets in that profile, all of which it overlaps. Sets that cannot overlap any other may be omitted.

    Each pair of overlapping profiles is counted once: either in ``pairs``, as ``a`` and ``b`` with their
    set counts in ``a_sets`` and ``b_sets``, or in both profiles' ``links`` counts in ``crowds``.
    """

    members: DataFrame
    pairs: DataFrame
    crowds: DataFrame

    def contacts(self) -> DataFrame:
        """Return rows of profile ``id``, a partial count of ``links`` to other profiles' sets, and a ``connected_to`` profile."""
        pair_links = self.pairs.selectExpr(
            "stack(2, a, b_sets, b, b, a_sets, b) AS (id, links, connected_to)"
        )
        return pair_links.unionByName(self.crowds)


def find_overlapping_sets(
    tokens: DataFrame, min_shared: int, one_in: int, crowd_above: int = 24
) -> Overlaps:
    """Find the overlaps among sets given as distinct rows of an integer ``id`` and a ``token``.

    Signatures shared by more than ``crowd_above`` profiles are tiled instead of paired; any value gives the same links.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")

    def threshold_sql(size_sql: str) -> str:
        return f"greatest({min_shared}, ({size_sql} + {one_in - 1}) div {one_in})"

    encoded_tokens = _with_token_frequencies(materialize(tokens))
    members = _build_profiles(encoded_tokens, threshold_sql("size"))

    representatives = members.filter("id = profile").selectExpr(
        "id", "size", f"{threshold_sql('size')} needed", "twins + 1 AS sets"
    )
    shared_tokens = join_skewed(
        encoded_tokens.filter("holders IS NOT NULL"), representatives, ["id"]
    )
    ranked = ordered_groups(
        shared_tokens.withColumn("_rarity", -F.col("holders")),
        ["id"],
        ["_rarity", "token"],
    )
    signatures = _build_signatures(
        ranked.running(crowded=row_number()).rows(),
        threshold_sql("size"),
        threshold_sql(f"size * {one_in}"),
    )

    is_dense = F.col("holders") > crowd_above
    shared_signatures, dense_count = materialize_and_aggregate(
        _find_shared_signatures(signatures), F.count_if(is_dense)
    )
    candidates = _find_candidate_pairs(shared_signatures.filter(~is_dense), one_in)
    dense_links = empty_df(tokens.sparkSession, DENSE_LINKS_SCHEMA)
    if dense_count:
        tiling = tile_dense_sets(shared_signatures.filter(is_dense))
        candidates = tiling.uncovered(candidates)
        dense_links = materialize(find_dense_links(ranked.rows(), tiling))
    return Overlaps(
        members.select("id", "profile", "twins"),
        materialize(_verify_candidates(candidates, ranked.rows())),
        dense_links,
    )


def find_connected_groups(overlaps: Overlaps) -> DataFrame:
    """Return each ``id`` that has an overlap, with its group (connected component) and number of ``links``.

    ``group_id`` is the lowest id in the group, and ``group_size`` is its number of sets.
    """
    edges = overlaps.contacts()
    linked_profiles = (
        edges.groupBy(F.col("id").alias("node"))
        .agg(F.sum("links").alias("others"))
        .join(
            connected_components(edges.selectExpr("id AS a", "connected_to AS b")),
            "node",
        )
        .withColumnRenamed("node", "profile")
    )
    sets = materialize(
        join_skewed(
            overlaps.members, materialize_lookup(linked_profiles), ["profile"], "left"
        )
        .selectExpr(
            "id",
            "coalesce(component, profile) AS component",
            "twins + coalesce(others, 0) AS links",
        )
        .filter("links > 0")
    )
    groups = sets.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_skewed(sets, materialize_lookup(groups), ["component"]).select(
        "id", "group_id", "group_size", "links"
    )


def _with_token_frequencies(tokens: DataFrame) -> DataFrame:
    """Encode each ``token`` as an integer and add its frequency as ``holders``. Both are null for unshared tokens."""
    shared_tokens = (
        tokens.groupBy("token").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    vocabulary = materialize_lookup(
        shared_tokens.withColumn("number", F.monotonically_increasing_id())
    )
    return join_skewed(tokens, vocabulary, ["token"], "left").selectExpr(
        "id", "number AS token", "holders"
    )


def _build_profiles(tokens: DataFrame, threshold: str) -> DataFrame:
    """Group sets into profiles by size and a 128-bit fingerprint of the tokens they share with other sets."""
    profile_keys = ["size", "_print_0", "_print_1"]
    fingerprints = materialize(
        tokens.groupBy("id")
        .agg(
            F.count("*").alias("size"),
            F.count("holders").alias("shared"),
            *(
                F.expr(
                    f"bit_xor(if(holders IS NULL, 0, xxhash64({salt}, token))) AS _print_{salt}"
                )
                for salt in (0, 1)
            ),
        )
        .filter(f"shared >= {threshold}")
    )
    profiles = fingerprints.groupBy(*profile_keys).agg(
        F.min("id").alias("profile"), F.expr("count(*) - 1 AS twins")
    )
    return join_skewed(
        fingerprints,
        materialize_lookup(profiles.filter("twins > 0")),
        profile_keys,
        "left",
    ).selectExpr(
        "id", "size", "coalesce(profile, id) AS profile", "coalesce(twins, 0) AS twins"
    )


def _build_signatures(
    ranked: DataFrame, min_threshold: str, max_threshold: str
) -> DataFrame:
    """Generate each profile's signatures; ``crowded`` ranks its tokens by descending frequency.

    Both sets in a pair must use the same number of buckets, ``2 ** level``, and the larger set determines the level.
    A profile therefore emits signatures at its ``own`` level and at those of the larger sets it could overlap.
    The bucket count grows with set size, which limits each bucket to a few dozen tokens.
    """

    def level_sql(threshold: str) -> str:
        return f"length(bin({threshold} div 2)) - 1"

    # At a given level, every pair must share at least twice as many tokens as there are buckets.
    skip_count = (
        f"greatest({min_threshold}, shiftleft(2L, level)) - shiftleft(1L, level) - 1"
    )
    return (
        ranked.selectExpr(
            "*",
            f"explode(sequence({level_sql(min_threshold)}, {level_sql(max_threshold)})) AS level",
        )
        .filter(f"crowded > {skip_count}")
        .groupBy(
            "id", "size", "level", F.expr("pmod(xxhash64(token), shiftleft(1L, level))")
        )
        .agg(F.expr("sort_array(collect_list(xxhash64(token))) AS class"))
        .selectExpr("id", "size", "level", "class", "posexplode(class) AS (place, one)")
        .selectExpr(
            "id", "size", "level", "one", "explode(slice(class, 1, place)) AS other"
        )
        .selectExpr(
            "id",
            "size",
            f"level = {level_sql(min_threshold)} AS own",
            "xxhash64(level, one, other) AS signature",
        )
    )


def _find_shared_signatures(signatures: DataFrame) -> DataFrame:
    """Return signatures shared between profiles, with their frequency (``holders``) and lowest id (``first_holder``)."""
    signatures = materialize(signatures)
    shared = (
        signatures.groupBy("signature")
        .agg(
            F.count("*").alias("holders"),
            F.min("id").alias("first_holder"),
            F.bool_or("own").alias("owned"),
        )
        .filter("holders > 1 AND owned")
    )
    return join_skewed(
        signatures, materialize_lookup(shared.drop("owned")), ["signature"]
    )


def _find_candidate_pairs(signatures: DataFrame, one_in: int) -> DataFrame:
    """Return the distinct profile pairs (``a``, ``b``) that share a signature at the level of the larger one, ``a``."""
    larger = signatures.filter("own").selectExpr(
        "signature", "id AS a", "size AS a_size"
    )
    smaller = signatures.selectExpr("signature", "id AS b", "size AS b_size")
    return (
        larger.join(smaller.hint("merge"), "signature")
        .filter(
            f"(b_size < a_size OR b_size = a_size AND b < a) AND a_size <= b_size * {one_in}"
        )
        .select("a", "b")
        .distinct()
    )


def _verify_candidates(candidates: DataFrame, tokens: DataFrame) -> DataFrame:
    """Keep the candidate pairs whose shared token count meets the larger set's threshold."""
    return (
        candidates.join(tokens.selectExpr("id AS b", "token", "sets AS b_sets"), "b")
        .join(
            tokens.selectExpr("id AS a", "token", "sets AS a_sets", "needed"),
            ["a", "token"],
        )
        .groupBy("a", "b", "a_sets", "b_sets", "needed")
        .count()
        .filter("count >= needed")
        .drop("count", "needed")
    )
