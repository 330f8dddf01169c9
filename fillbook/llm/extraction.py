"""Extract the main text of web pages using per-host wrapper induction.

A host's layouts are merged into a template, and all its pages are aligned with that template. Text that
is constant in a slot across pages is boilerplate. Slots whose text varies hold the content, and their
average text length determines which of them is the article.
"""

import hashlib
import json
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.llm.articles import select_article_blocks, get_content_blocks
from fillbook.llm.batches import (
    Columns,
    low_footprint_conf,
    map_batches,
    map_texts,
    to_python_strings,
)
from fillbook.llm.dom import Block, Page
from fillbook.llm.tree_matching import (
    Layout,
    align,
    from_json,
    extract_layout,
    merge_layouts,
    to_json,
)
from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.operators.rows import first_per_key
from fillbook.runtime import materialize, materialize_and_aggregate

# A text is constant if it appears in the same slot on at least this fraction of the host's pages.
_CONSTANT_TEXT_THRESHOLD = 0.8
# Rotating notices also count as constant. As fractions of the host's pages, each must reach _ROTATING_TEXT_THRESHOLD,
# their slot must be filled on _CONSTANT_TEXT_THRESHOLD, and it must contain no other text on _CONSTANT_SLOT_THRESHOLD.
_ROTATING_TEXT_THRESHOLD = 0.1
_CONSTANT_SLOT_THRESHOLD = 0.95
# With fewer articles than this, rotation cannot be detected and they may all be versions of the same article.
_MIN_EVIDENCE_PAGES = 4
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_CACHE_SIZE = 1024


class _Wrapper(NamedTuple):
    template: Layout
    pages: int
    varying: dict[int, float]
    constant_texts: set[tuple[int, int]]


def extract_main_text(pages: DataFrame, **options: int) -> DataFrame:
    """Return page_id, url and the article ``text`` for each row of ``pages`` (page_id, url, html).

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a
    blank line. Null or empty html yields empty text. Pages with no host, or whose host has only one article,
    fall back to markup-only extraction. Each input row produces one output row, regardless of its id. Other
    columns are ignored, and empty input yields empty output. Invalid UTF-8 bytes are decoded as U+FFFD.
    ``options`` are passed to ``induce_wrappers``.
    """
    return apply_wrappers(pages, induce_wrappers(pages, **options))


def induce_wrappers(
    pages: DataFrame, min_pages: int = 2, template_layouts: int = 64
) -> DataFrame:
    """Return the ``host`` and JSON ``wrapper`` for each host with at least ``min_pages`` distinct articles.

    The template is merged from all the host's layouts, about ``template_layouts`` at a time. Pages are
    deduplicated by article text, then aligned with the template and counted. Only outlines and digests are
    shuffled, and a large host's pages are never collected in a single task.
    """
    if template_layouts < 2:
        raise ValueError("need to merge at least two layouts at a time")
    with low_footprint_conf(pages.sparkSession):
        outlines = _build_page_outlines(
            _with_host(pages).filter("host IS NOT NULL").select("host", "html")
        )
        outlines = materialize(
            first_per_key(outlines, ["host", "article"], ["layout", "blocks"])
        )
        layouts = outlines.groupBy("host", "layout").agg(F.count("*").alias("pages"))
        templates = materialize_lookup(
            _build_templates(layouts, template_layouts, min_pages)
        )
        aligned_blocks = _align_blocks_to_slots(
            join_skewed(outlines, templates, ["host"]).drop("article")
        )
        slots = (
            _compute_slot_statistics(aligned_blocks)
            .groupBy("host")
            .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
        )
        wrapper = F.to_json(F.struct("template", "pages", "slots")).alias("wrapper")
        return materialize(slots.join(templates, "host").select("host", wrapper))


def apply_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text like ``extract_main_text``, using existing wrappers that may come from an earlier crawl."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        extractor = _Extractor()
        for batch in batches:
            texts = map(
                extractor.main_text,
                to_python_strings(batch["html"]),
                batch["wrapper"].to_pylist(),
            )
            yield batch["page_id"], batch["url"], list(texts)

    pages_with_wrappers = join_skewed(
        _with_host(pages), materialize_lookup(wrappers), ["host"], "left"
    ).drop("host")
    return map_texts(
        pages_with_wrappers,
        extract_batches,
        "page_id BIGINT, url STRING, text STRING",
        "html",
    )


class _Extractor:
    """Applies wrappers to pages, with LRU caches for parsed wrappers and alignments."""

    def __init__(self) -> None:
        self._wrapper = lru_cache(_CACHE_SIZE)(_parse_wrapper)
        self._align = lru_cache(_CACHE_SIZE)(align)

    def main_text(self, html: str, wrapper: str | None) -> str:
        page = Page(html)
        blocks = get_content_blocks(page)
        article = (
            self._content(page, blocks, self._wrapper(wrapper))
            if wrapper
            else _select_blocks_by_markup(blocks)
        )
        return "\n\n".join(block.text for block in article)

    def _content(
        self, page: Page, blocks: list[Block], wrapper: _Wrapper
    ) -> list[Block]:
        layout, node_ids = extract_layout(page.elements[0])
        slot_by_node = self._align(layout, wrapper.template)
        aligned_blocks = [
            (block, slot_by_node.get(node_ids[block.element])) for block in blocks
        ]
        varying_blocks = [
            (block, slot)
            for block, slot in aligned_blocks
            if (slot, _digest(block.text)) not in wrapper.constant_texts
        ]
        # A constant headline means the host's pages are versions of one article, so no template can be inferred.
        if _has_headline(blocks) and not _has_headline(
            block for block, _ in varying_blocks
        ):
            return _select_blocks_by_markup(blocks)
        if wrapper.pages < _MIN_EVIDENCE_PAGES and _is_article_mostly_constant(
            blocks, [block for block, _ in varying_blocks]
        ):
            return _select_blocks_by_markup(blocks)
        blocks_per_slot = Counter(slot for _, slot in varying_blocks)
        weights = [
            (
                wrapper.varying[slot] / blocks_per_slot[slot]
                if slot in wrapper.varying
                else block.unlinked
            )
            for block, slot in varying_blocks
        ]
        return select_article_blocks([block for block, _ in varying_blocks], weights)


def _select_blocks_by_markup(blocks: list[Block]) -> list[Block]:
    return select_article_blocks(blocks, [block.unlinked for block in blocks])


def _is_article_mostly_constant(
    blocks: list[Block], varying_blocks: list[Block]
) -> bool:
    """Return whether most of the article text found by markup-only extraction is constant."""
    article = _select_blocks_by_markup(blocks)
    varying_set = set(varying_blocks)
    return 2 * sum(block.unlinked for block in article if block in varying_set) < sum(
        block.unlinked for block in article
    )


def _has_headline(blocks: Iterable[Block]) -> bool:
    headlines = (block.element for block in blocks if block.element.tag == "h1")
    return any(
        ancestor.tag == "article"
        for headline in headlines
        for ancestor in headline.lineage()
    )


def _with_host(pages: DataFrame) -> DataFrame:
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", "string(html) AS html"
    )
    return pages.withColumn(
        "host",
        F.nullif(F.regexp_extract(F.lower(F.trim("url")), _HOST_PATTERN, 1), F.lit("")),
    )


def _digest(text: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(text.encode(), digest_size=8).digest(), signed=True
    )


def _build_page_outlines(pages: DataFrame) -> DataFrame:
    """Return each page's layout, a digest of its content as ``article``, and its distinct blocks without their text."""

    def build_outline(html: str) -> tuple[str, int, list[tuple[int, int, int]]]:
        page = Page(html)
        blocks, (layout, node_ids) = get_content_blocks(page), extract_layout(
            page.elements[0]
        )
        block_summaries = {
            (node_ids[block.element], _digest(block.text), block.unlinked)
            for block in blocks
        }
        return (
            to_json(layout),
            _digest("\n".join(block.text for block in blocks)),
            sorted(block_summaries),
        )

    def build_batch_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield batch["host"], *zip(
                *map(build_outline, to_python_strings(batch["html"]))
            )

    schema = "host STRING, layout STRING, article BIGINT, blocks ARRAY<STRUCT<node: INT, digest: BIGINT, size: INT>>"
    return map_texts(pages, build_batch_outlines, schema, "html")


def _build_templates(
    layouts: DataFrame, template_layouts: int, min_pages: int
) -> DataFrame:
    """Tree-reduce each host's layouts: bucket them, merge each bucket, and repeat until one template remains."""

    def merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            merged = [
                to_json(merge_layouts(map(from_json, json_layouts.as_py())))
                for json_layouts in batch["layouts"]
            ]
            yield *batch.drop_columns("layouts").columns, merged

    host_counts = layouts.groupBy("host").agg(
        F.expr("sum(pages) AS pages"), F.expr("count(*) AS parts")
    )
    host_counts = materialize_lookup(host_counts.filter(F.col("pages") >= min_pages))
    pending = join_skewed(
        layouts.withColumnRenamed("pages", "uses"), host_counts, ["host"]
    )
    pending = pending.withColumn("part", F.expr("pmod(xxhash64(layout), parts)"))
    finished = []
    next_level_columns = {
        "part": F.expr(f"part DIV {template_layouts}"),
        "parts": F.ceil(F.col("parts") / template_layouts),
    }
    layouts_by_frequency = F.expr(
        "sort_array(collect_list(struct(-uses, layout))).layout AS layouts"
    )
    schema = "host STRING, pages BIGINT, parts BIGINT, part BIGINT, uses BIGINT, layout STRING"
    while True:
        buckets = (
            pending.withColumns(next_level_columns)
            .groupBy("host", "pages", "parts", "part")
            .agg(F.sum("uses"), layouts_by_frequency)
        )
        merged, n_pending = materialize_and_aggregate(
            map_batches(buckets, merge_buckets, schema), F.expr("count_if(parts > 1)")
        )
        finished.append(
            merged.filter("parts = 1").selectExpr("host", "pages", "layout AS template")
        )
        if not n_pending:
            return reduce(lambda acc, df: acc.union(df), finished)
        pending = merged.filter("parts > 1")


def _align_blocks_to_slots(outlines: DataFrame) -> DataFrame:
    """Return one row per block, with its slot in the host's template."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        align_cached = lru_cache(_CACHE_SIZE)(
            lambda layout, template: align(from_json(layout), from_json(template))
        )
        for batch in batches:
            slots = map(
                align_cached, batch["layout"].to_pylist(), batch["template"].to_pylist()
            )
            yield batch["host"], batch["pages"], batch["blocks"], list(slots)

    blocks_type = outlines.schema["blocks"].dataType.simpleString()
    aligned_pages = map_texts(
        outlines,
        align_batches,
        f"host STRING, pages BIGINT, blocks {blocks_type}, slots MAP<INT, INT>",
        "template",
    )
    # Blocks are sorted by node, so ``opens`` flags the first block in a slot and counts each page once per slot.
    opens_expr = "NOT (block.node <=> get(blocks, n - 1).node) AS opens"
    explode_expr = (
        f"inline(transform(blocks, (block, n) -> struct(block, {opens_expr})))"
    )
    slot_expr = "try_element_at(slots, block.node) AS slot"
    exploded_blocks = aligned_pages.selectExpr("host", "pages", "slots", explode_expr)
    return exploded_blocks.selectExpr(
        "host", "pages", slot_expr, "block.digest", "block.size", "opens"
    )


def _compute_slot_statistics(aligned_blocks: DataFrame) -> DataFrame:
    """Compute the varying characters per page and the constant text digests for each host and slot."""
    text_stats = aligned_blocks.groupBy("host", "pages", "slot", "digest").agg(
        F.expr("count(*) uses"),
        F.expr("max(size) size"),
        F.expr("count_if(opens) opened"),
    )
    is_constant = f"uses >= {_CONSTANT_TEXT_THRESHOLD} * pages"
    is_recurring = (
        f"({is_constant} OR uses >= greatest(2, {_ROTATING_TEXT_THRESHOLD} * pages))"
    )
    is_filled = f"pages >= {_MIN_EVIDENCE_PAGES} AND sum(opened) >= {_CONSTANT_TEXT_THRESHOLD} * pages"
    is_rotating = f"{is_filled} AND pages - sum(if({is_recurring}, 0, uses)) >= {_CONSTANT_SLOT_THRESHOLD} * pages"

    def build_stats_expr(is_boilerplate: str) -> str:
        varying_expr = f"sum(if({is_boilerplate}, 0, uses * size)) / least(sum(uses), pages) AS varying"
        return f"struct(slot, {varying_expr}, sort_array(collect_list(if({is_boilerplate}, digest, NULL))) AS constants)"

    slot_stats = F.expr(
        f"if({is_rotating}, {build_stats_expr(is_recurring)}, {build_stats_expr(is_constant)}) AS chosen"
    )
    return (
        text_stats.groupBy("host", "pages", "slot")
        .agg(slot_stats)
        .selectExpr("host", "chosen AS slot")
    )


def _parse_wrapper(text: str) -> _Wrapper:
    parsed = json.loads(text)
    return _Wrapper(
        from_json(parsed["template"]),
        parsed.get("pages", _MIN_EVIDENCE_PAGES),
        {entry["slot"]: entry["varying"] for entry in parsed["slots"]},
        {
            (entry["slot"], digest)
            for entry in parsed["slots"]
            for digest in entry["constants"]
        },
    )
