"""Schema inference for journals, and pivoting of page properties into a wide table."""

import hashlib
import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.properties import (
    SUPPORTED_TYPES,
    decode_properties,
    decoded_value,
)
from fillbook.journal.entries import ENTRY_PROPERTIES
from fillbook.journal.pages import PAGE_KEY, explode_properties
from fillbook.operators.joins import join_skewed
from fillbook.runtime import materialize

_FIXED_COLUMNS = [*PAGE_KEY, "created_ts"]


def infer_journal_schemas(pages: DataFrame) -> DataFrame:
    """Return the page count, first position, missing count and type conflict flag per account, property and type."""
    pages = materialize(pages.select("account_id", "properties"))
    type_stats = materialize(
        explode_properties(pages)
        .groupBy("account_id", "name", "type")
        .agg(F.count("*").alias("pages"), F.min("pos").alias("first_pos"))
    )
    name_stats = type_stats.groupBy("account_id", "name").agg(
        F.sum("pages").alias("named"), F.count("*").alias("types")
    )
    page_counts = pages.groupBy("account_id").agg(F.count("*").alias("size"))
    joined = join_skewed(
        join_skewed(type_stats, name_stats, ["account_id", "name"]),
        page_counts,
        ["account_id"],
    )
    return joined.selectExpr(
        *type_stats.columns, "size - named AS missing_pages", "types > 1 AS conflicting"
    )


def find_unsupported_types(pages: DataFrame) -> DataFrame:
    """Return the property types that cannot be decoded, with their usage counts and property names."""
    return (
        explode_properties(pages)
        .filter(~F.col("type").isin(*SUPPORTED_TYPES))
        .groupBy("type")
        .agg(
            F.count("*").alias("cells"),
            F.count_distinct("account_id").alias("accounts"),
            F.sort_array(F.collect_set("name")).alias("names"),
        )
    )


def build_wide_table(pages: DataFrame) -> DataFrame:
    """Pivot to one row per page and one column per distinct property name and type, with no column limit.

    The standard entry properties always come first and use the entry column names. The rest are named
    by :func:`column_name`. Each column's metadata records the original ``property`` and ``type``.
    """
    pages = materialize(pages.select(*_FIXED_COLUMNS, "properties"))
    observed = set(
        map(
            tuple, explode_properties(pages).select("name", "type").distinct().collect()
        )
    )
    extra_columns = {
        column_name(*pair): pair
        for pair in sorted(observed - set(ENTRY_PROPERTIES.values()))
    }
    columns = ENTRY_PROPERTIES | extra_columns

    def to_struct(properties: Column) -> Column:
        return F.struct(
            *(
                decoded_value(properties[name], type_).alias(col)
                for col, (name, type_) in columns.items()
            )
        )

    # Using a lambda decodes each page once and keeps codegen from emitting a method too large to compile.
    wide_df = pages.select(
        *_FIXED_COLUMNS,
        F.inline(F.transform(F.array(decode_properties("properties")), to_struct)),
    )
    annotated = [
        F.col(col).alias(col, metadata={"property": name, "type": type_})
        for col, (name, type_) in columns.items()
    ]
    return wide_df.select(*_FIXED_COLUMNS, *annotated)


def column_name(name: str, property_type: str) -> str:
    """Return a stable column name derived only from the property's name and type.

    Spark is case-insensitive and treats dots and backticks specially, so a hash suffix prevents name collisions.
    """
    stem = re.sub(r"\W+", "_", name.upper().casefold()).strip("_") or "property"
    return f"{stem}_{hashlib.sha256(json.dumps([name, property_type]).encode()).hexdigest()[:12]}"
