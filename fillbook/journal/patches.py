"""Evolve a journal's schema with patches that each add, rename or drop one property."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.functions.json_text import is_json_object
from fillbook.functions.properties import text_at
from fillbook.operators.components import connected_components
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.operators.ordered import get_block_rows, ordered_groups, previous_non_null
from fillbook.operators.rows import (
    conform_to_schema,
    union_all,
    with_columns_evaluated_once,
)
from fillbook.runtime import materialize, materialize_and_aggregate, run_concurrently

_PROPERTY_KEY = ["account_id", "name"]
_PATCH_ORDER = ["patch_ts", "patch_id"]
_OUTCOME_SCHEMA = "account_id bigint, patch_id bigint, reason string, name string, source_name string, added_type string"
# Integer codes for a step's action and outcome, used by the rename chain resolver.
_BEGIN, _ADD, _RENAME, _DROP = range(4)
_STANDS, _DROPPED, _ABSENT, _TAKEN = range(4)


class PatchResult(NamedTuple):
    """The result of applying patches.

    ``definition`` lists each account's final property names, with each property's original ``source_name``
    or the ``added_type`` it was created with, and the number of ``pages`` that have a value for it.
    ``pages`` contains the patched pages, and ``rejected`` the patches that were not applied, with a ``reason``.
    """

    definition: DataFrame
    pages: DataFrame
    rejected: DataFrame


def parse_patches(patches: DataFrame) -> DataFrame:
    """Deduplicate patches and parse each one's ``operation`` (null if malformed), property ``name`` and ``argument``.

    ``argument`` is the new name for a rename, or the property type for an add.
    """
    members = F.try_variant_get(
        F.try_parse_json("body"), "$.properties", "map<string,variant>"
    )
    parsed = (
        with_columns_evaluated_once(
            patches.distinct(),
            members=F.when(is_json_object("body"), F.map_entries(members)),
        )
        .withColumn("member", F.expr("if(array_size(members) = 1, members[0], NULL)"))
        .withColumn(
            "settings",
            F.expr("map_entries(try_cast(member.value AS map<string,variant>))"),
        )
        .withColumn(
            "setting", F.expr("if(array_size(settings) = 1, settings[0], NULL)")
        )
        .withColumn("new_name", text_at(F.col("setting.value")))
    )
    operation = """
        CASE WHEN is_variant_null(member.value) THEN 'drop'
             WHEN setting.key != 'name' THEN 'add'
             WHEN new_name IS NOT NULL THEN 'rename' END AS operation
    """
    argument = "if(setting.key = 'name', new_name, setting.key) AS argument"
    return parsed.selectExpr(
        *patches.columns, operation, "member.key AS name", argument
    )


def apply_patches(
    pages: DataFrame, accounts: DataFrame, patches: DataFrame
) -> PatchResult:
    """Apply each account's patches to its pages in timestamp order. ``pages`` is scanned twice.

    ``accounts`` lists the accounts that have a journal, even an empty one.
    """
    journal_accounts = accounts.select("account_id", F.lit(True).alias("has_journal"))
    rejection_reason = F.expr(
        "CASE WHEN operation IS NULL THEN 'malformed' WHEN has_journal IS NULL THEN 'no_journal' END"
    )
    names = pages.select(
        "account_id",
        F.explode(F.array_distinct(F.map_keys("properties"))).alias("name"),
    )
    parsed, original_properties = run_concurrently(
        pages.sparkSession,
        lambda: materialize(
            join_skewed(
                parse_patches(patches), journal_accounts, ["account_id"], "left"
            ).withColumn("reason", rejection_reason)
        ),
        lambda: materialize(
            names.groupBy(*_PROPERTY_KEY).agg(F.count("*").alias("pages"))
        ),
    )

    valid_patches = parsed.filter("reason IS NULL").select(
        *_PROPERTY_KEY, "patch_ts", "patch_id", "operation", "argument"
    )
    old_and_new_names = (
        "explode(array(name, if(operation = 'rename', argument, name))) AS name"
    )
    referenced_names = valid_patches.selectExpr(
        "account_id", old_and_new_names
    ).distinct()
    steps = union_all(
        [
            valid_patches,
            original_properties.join(referenced_names, _PROPERTY_KEY, "left_semi"),
        ]
    )
    outcomes = materialize(_apply_in_order(steps))

    unaffected = original_properties.join(
        referenced_names, _PROPERTY_KEY, "left_anti"
    ).withColumn("source_name", F.col("name"))
    affected = (
        outcomes.filter("patch_id IS NULL")
        .join(
            original_properties.withColumnRenamed("name", "source_name"),
            ["account_id", "source_name"],
            "left",
        )
        .selectExpr(
            *_PROPERTY_KEY, "source_name", "added_type", "coalesce(pages, 0) AS pages"
        )
    )
    conflicting_patches = parsed.drop("reason").join(
        outcomes.select("patch_id", "reason"), "patch_id"
    )
    return PatchResult(
        definition=union_all([affected.filter("name IS NOT NULL"), unaffected]),
        pages=_rewrite_page_properties(pages, outcomes.filter("patch_id IS NULL")),
        rejected=conflicting_patches.unionByName(
            parsed.filter("reason IS NOT NULL")
        ).select(*patches.columns, "reason"),
    )


def _apply_in_order(steps: DataFrame) -> DataFrame:
    """Apply patches to property names in order. Input rows with a null ``patch_id`` are the initial names.

    Return the rejected patches and the final names (null ``patch_id``). A dropped original has a null ``name``.
    """
    renamed = steps.filter("operation = 'rename'").selectExpr(
        "account_id", "explode(array(name, argument)) AS name"
    )
    steps = join_skewed(
        steps,
        renamed.distinct().withColumn("renamed", F.lit(True)),
        _PROPERTY_KEY,
        "left",
    )
    steps = steps.withColumn("step", F.monotonically_increasing_id())
    steps, chain_step_count = materialize_and_aggregate(steps, F.count("renamed"))
    outcomes = _apply_adds_and_drops(steps.filter("renamed IS NULL"))
    if chain_step_count:
        outcomes.append(
            _apply_renames(
                steps.filter("renamed"),
                in_strands=chain_step_count > get_block_rows(steps.sparkSession),
            )
        )
    return conform_to_schema(union_all(outcomes), _OUTCOME_SCHEMA)


def _apply_adds_and_drops(steps: DataFrame) -> list[DataFrame]:
    """Resolve the names that are not involved in any rename.

    A name always exists after an add and never after a drop, whether or not the patch was rejected.
    """
    present = previous_non_null(F.expr("NOT operation <=> 'drop'"))
    rejection_reason = """
        CASE WHEN operation = 'add' AND present THEN 'name_taken'
             WHEN operation = 'drop' AND NOT present <=> true THEN 'name_absent' END
    """
    validated_steps = (
        ordered_groups(steps, _PROPERTY_KEY, _PATCH_ORDER)
        .running(present=present)
        .derive(reason=rejection_reason)
        .rows()
    )
    final_states = (
        validated_steps.filter("reason IS NULL")
        .groupBy(*_PROPERTY_KEY)
        .agg(
            F.max(F.struct(*_PATCH_ORDER, "operation", "argument")).alias("last"),
            F.expr("any(patch_id IS NULL) original"),
        )
    )
    final_name = "if(last.operation IS NULL, name, NULL) AS name"
    return [
        validated_steps.filter("reason IS NOT NULL").select(
            "account_id", "patch_id", "reason"
        ),
        final_states.filter("original").selectExpr(
            "account_id", final_name, "name AS source_name"
        ),
        final_states.filter("last.operation = 'add'").selectExpr(
            *_PROPERTY_KEY, "last.argument AS added_type"
        ),
    ]


def _apply_renames(steps: DataFrame, in_strands: bool) -> DataFrame:
    """Resolve names linked by renames, partitioning by connected component if ``in_strands``, else by account.

    Each patch depends on all earlier ones in its rename chain, so a chain cannot be split across partitions.
    Steps are encoded as integers and streamed through the resolver, then joined back to their names.
    """
    action = f"CASE operation WHEN 'add' THEN {_ADD} WHEN 'rename' THEN {_RENAME} WHEN 'drop' THEN {_DROP} END"
    nodes = [
        "xxhash64(account_id, name) AS node",
        "xxhash64(account_id, argument) AS to",
    ]
    encoded = steps.selectExpr(
        "*", "account_id AS strand", f"coalesce({action}, {_BEGIN}) AS action", *nodes
    )
    if in_strands:
        components = connected_components(
            encoded.filter("operation = 'rename'").selectExpr("node AS a", "to AS b")
        )
        encoded = join_skewed(encoded, components, ["node"]).withColumn(
            "strand", F.col("component")
        )
    outcomes = (
        encoded.repartition("strand")
        .sortWithinPartitions("strand", *_PATCH_ORDER)
        .select("strand", "step", "action", "node", "to")
        .mapInArrow(
            _make_rename_chain_resolver(), "step bigint, origin bigint, fate bigint"
        )
    )
    origins = steps.selectExpr(
        "step origin",
        "if(patch_id IS NULL, name, NULL) source_name",
        "argument added_type",
    )
    return (
        outcomes.join(steps, "step")
        .join(origins, "origin")
        .withColumns(
            {
                "patch_id": F.expr(
                    f"if(fate IN ({_ABSENT}, {_TAKEN}), patch_id, NULL)"
                ),
                "reason": F.expr(
                    f"CASE fate WHEN {_ABSENT} THEN 'name_absent' WHEN {_TAKEN} THEN 'name_taken' END"
                ),
                "name": F.expr(
                    f"if(fate = {_STANDS}, if(operation = 'rename', argument, name), NULL)"
                ),
            }
        )
    )


def _make_rename_chain_resolver() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the ``mapInArrow`` function that emits step outcomes (``fate``) with each property's ``origin`` step."""

    def resolve_chain(
        chain: Iterable[tuple[int, ...]],
    ) -> Iterator[tuple[int, int, int]]:
        active_nodes: dict[int, tuple[int, int, bool]] = {}
        for _, step, action, node, target in chain:
            if action in (_RENAME, _DROP) and node not in active_nodes:
                yield step, step, _ABSENT
            elif (
                action != _DROP
                and (target if action == _RENAME else node) in active_nodes
            ):
                yield step, step, _TAKEN
            elif action in (_BEGIN, _ADD):
                active_nodes[node] = step, step, action == _BEGIN
            else:
                _, origin, is_original = active_nodes.pop(node)
                if action == _RENAME:
                    active_nodes[target] = step, origin, is_original
                elif is_original:
                    yield step, origin, _DROPPED
        yield from (
            (step, origin, _STANDS) for step, origin, _ in active_nodes.values()
        )

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        steps = (
            step
            for batch in batches
            for step in zip(*(column.to_numpy().tolist() for column in batch.columns))
        )
        outcomes = (
            outcome
            for _, chain in groupby(steps, itemgetter(0))
            for outcome in resolve_chain(chain)
        )
        while chunk := list(islice(outcomes, 100_000)):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*chunk)],
                ["step", "origin", "fate"],
            )

    return resolve_partition


def _rewrite_page_properties(pages: DataFrame, changes: DataFrame) -> DataFrame:
    """Rewrite ``properties`` to use the final names, initializing added properties as empty."""
    empty_value = "to_json(map_concat(map('type', added_type), if(added_type = 'type', map(), map(added_type, NULL))))"
    renames = (
        "collect_list(struct(source_name, name)) FILTER (WHERE added_type IS NULL)"
    )
    additions = f"collect_list(struct(name AS key, {empty_value} AS value)) FILTER (WHERE added_type IS NOT NULL)"
    account_changes = changes.groupBy("account_id").agg(
        F.expr(f"map_from_entries({renames}) AS renamed"),
        F.expr(f"sort_array({additions}) AS added"),
    )
    renamed_entries = """
        transform(
            array_distinct(map_keys(properties)),
            old -> struct(if(map_contains_key(renamed, old), renamed[old], old) AS key, properties[old] AS value)
        )
    """
    patched = f"map_from_entries(concat(coalesce(filter({renamed_entries}, one -> one.key IS NOT NULL), array()), added))"
    return (
        join_skewed(pages, materialize_lookup(account_changes), ["account_id"], "left")
        .withColumn("properties", F.expr(f"if(added IS NULL, properties, {patched})"))
        .drop("renamed", "added")
    )
