"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, KDD 2003).

All pages of a host are merged into one tree, where each node is a path of layout boxes identified by its hash. The tree
is a DataFrame built by aggregation, so it scales to any number of pages per host. For a node that appears on m pages:

- *Presentation* importance is the base-m entropy of its child element sequences.
- *Content* importance is 1 minus the mean entropy of its text features across those pages. It ranges from
  0 for text that is identical on every page to 1 for text that never repeats.

The base is capped at ``ENTROPY_BASE``, so on large hosts importance depends on relative frequency, not page count.
Pages with the same nodes share a *layout*. Importance is propagated bottom-up once per layout, and branches below the
threshold are pruned from every page with that layout.

The leaves are *passages*: the paragraphs, lists, tables and other text blocks in a box. They are keyed by their text
because their position varies with the length of each article.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    least,
    lit,
    ln,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)
from xxhash import xxh3_64_intdigest

from hireloom.llm.html_pages import CONTENT, FURNITURE, Page
from hireloom.llm.texts import iter_rows, iter_chunks, map_texts, to_utf8_bytes
from hireloom.operators.skew import GROUP_SIZE, join_groups, join_skewed, stage_groups
from hireloom.scratch import stage

IMPORTANCE_THRESHOLD = 0.3
PRESENTATION_WEIGHT = 0.2
ENTROPY_BASE = 1000

# Shorter blocks use word-level features, so a changing date or name does not make template text look unique.
_WORD_FEATURES_LENGTH_LIMIT = 80
_HTML_BYTES_PER_CHUNK = 16_000_000
_HOST = re.compile(rb"(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)")
_COUNTS_SCHEMA = (
    "node bigint, kind string, value bigint, pages bigint, characters bigint, link_characters bigint, "
    "boxes array<struct<node:bigint, parent:int, role:string>>"
)
_PARSED_PAGE_SCHEMA = (
    "layout bigint, blocks array<struct<box:int, text:string, passage:bigint>>"
)


def extract_main_text(
    pages: DataFrame, threshold: float = IMPORTANCE_THRESHOLD
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each input page (``page_id``, ``url``, ``html``).

    A branch is pruned if its importance is below ``threshold`` times that of the page's main body. Entropy cannot
    distinguish reader comments or rotating ads from an article, and gives no signal for single-page hosts. Importance
    is therefore also reduced for links, for boxes marked up as menus, ads, comments and similar, and for text outside
    a declared article. The remaining blocks are decoded, whitespace-normalized, trimmed and joined with newlines.

    Within a retained box, a passage is dropped if it appears on most of the box's pages and scores below ``threshold``
    times the box's importance. Duplicate articles repeat in the same way, so such passages are retained if they make
    up most of the box's text on the host, or all of a page's text.

    Null or empty HTML yields empty text; long or malformed HTML is parsed in full. Pages without a URL are treated as
    one host. IDs may be null or duplicated; each row counts as a page. Other input columns are ignored.
    """
    counts = stage(
        pages.select(to_utf8_bytes("url"), to_utf8_bytes("html"))
        .toDF("url", "html")
        .mapInArrow(_count_page_features, _COUNTS_SCHEMA),
        "styles",
    )
    layouts = stage_groups(_classify_layout_boxes(counts, threshold), ["layout"])
    page_col = map_texts(
        lambda: partial(map, _extract_layout_and_blocks),
        _PARSED_PAGE_SCHEMA,
        to_utf8_bytes("url"),
        to_utf8_bytes("html"),
    )
    parsed = pages.select("page_id", "url", page_col.alias("page")).select(
        "page_id", "url", "page.*"
    )
    retained_blocks = F.filter("blocks", lambda block: col("keep")[block.box])
    non_template_blocks = F.filter(
        retained_blocks, lambda block: ~array_contains("standing", block.passage)
    )
    main_blocks = (
        when(F.size("standing") == 0, retained_blocks)
        .when(F.size(non_template_blocks) > 0, non_template_blocks)
        .otherwise(retained_blocks)
    )
    joined = join_groups(parsed, layouts, spread_by=["page_id", "url"])
    return joined.select(
        "page_id", "url", array_join(main_blocks["text"], "\n").alias("text")
    )


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _parse_page(
    url: bytes, html: bytes
) -> tuple[Page, tuple[tuple[int, int, str], ...]]:
    """Return the parsed page and its layout, a (node, parent, role) tuple per box."""
    page = Page(html.decode(errors="replace"))
    nodes = [xxh3_64_intdigest(_HOST.match(url.strip().lower())[1]) >> 1]
    for box in page.boxes[1:]:
        nodes.append(_hash(box.label, nodes[box.parent]))
    return page, tuple(
        (node, box.parent, box.role)
        for node, box in zip(nodes, page.boxes, strict=True)
    )


def _extract_layout_and_blocks(url: bytes, html: bytes) -> tuple:
    page, layout = _parse_page(url, html)
    passage_hashes = {
        (box, passage_idx): _hash(text, layout[box][0])
        for (box, passage_idx), text in _extract_passages(page).items()
    }
    indexed_blocks = zip(page.blocks, page.passages, strict=True)
    return _hash(repr(layout)), [
        (box, text, passage_hashes[box, passage_idx])
        for (box, text), passage_idx in indexed_blocks
    ]


def _extract_passages(page: Page) -> dict[tuple[int, int], str]:
    """Return the text of each passage, keyed by (box index, passage index)."""
    blocks = defaultdict(list)
    for (box, text), passage_idx in zip(page.blocks, page.passages, strict=True):
        blocks[box, passage_idx].append(text)
    return {passage: "\n".join(texts) for passage, texts in blocks.items()}


def _count_page_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate page counts in each chunk by layout, by node, and by each node's styles, features and passages."""
    boxes_type = pa.list_(
        pa.struct({"node": pa.int64(), "parent": pa.int32(), "role": pa.string()})
    )
    numeric_fields = dict.fromkeys(
        ["value", "pages", "characters", "link_characters"], pa.int64()
    )
    row_type = pa.struct(
        {"node": pa.int64(), "kind": pa.string(), **numeric_fields, "boxes": boxes_type}
    )
    for rows in iter_chunks(
        iter_rows(batches), _HTML_BYTES_PER_CHUNK, lambda row: len(row[-1]) + 256
    ):
        layouts, nodes, styles, features, passages, characters, link_characters = (
            Counter() for _ in range(7)
        )
        for url, html in rows:
            page, layout = _parse_page(url, html)
            layouts[layout] += 1
            for (node, *_), box in zip(layout, page.boxes, strict=True):
                nodes[node] += 1
                characters[node] += box.characters
                link_characters[node] += box.link_characters
                styles[node, " ".join(box.style)] += 1
            # Skip text in boxes marked up as boilerplate: their importance is zero regardless of content.
            is_boilerplate = _within_role_mask(
                ((parent, role) for _, parent, role in layout), FURNITURE
            )
            blocks = (
                (layout[box][0], text)
                for box, text in page.blocks
                if not is_boilerplate[box]
            )
            features.update(
                {
                    (node, feature)
                    for node, text in blocks
                    for feature in _extract_features(text)
                }
            )
            texts = (
                (layout[box][0], text)
                for (box, _), text in _extract_passages(page).items()
                if not is_boilerplate[box]
            )
            passages.update(
                {
                    (node, _hash(text, node), len(text) - text.count("\n"))
                    for node, text in texts
                }
            )
        count_rows = [
            (None, "layout", _hash(repr(layout)), count, 0, 0, layout)
            for layout, count in layouts.items()
        ]
        count_rows += [
            (node, "node", 0, count, characters[node], link_characters[node], None)
            for node, count in nodes.items()
        ]
        count_rows += [
            (node, "passage", key, count, count * size, 0, None)
            for (node, key, size), count in passages.items()
        ]
        for kind, counts in (("style", styles), ("feature", features)):
            count_rows += [
                (node, kind, _hash(value), count, 0, 0, None)
                for (node, value), count in counts.items()
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(count_rows, row_type))


def _extract_features(block: str) -> list[str]:
    return block.split() if len(block) < _WORD_FEATURES_LENGTH_LIMIT else [block]


def _build_site_trees(counts: DataFrame) -> DataFrame:
    """Compute presentation importance, content importance and mean character counts for each node."""
    count_cols = ("pages", "characters", "link_characters")
    by_value = counts.filter(~col("kind").isin("layout", "passage")).groupBy(
        "node", "kind", "value"
    )
    value_counts = by_value.agg(*(F.sum(name).alias(name) for name in count_cols))
    # Entropy only needs the number of values at each page frequency, which reduces each node to a few rows.
    histogram = value_counts.groupBy("node", "kind", col("pages").alias("on_pages"))
    histogram = histogram.agg(*(F.sum(name).alias(name) for name in count_cols))

    pages = col("pages")
    surprisal = _normalized_surprisal(
        F.max("on_pages").over(Window.partitionBy("node"))
    )

    def mean_surprisal(kind: str) -> Column:
        weight = when(col("kind") == kind, pages)
        return coalesce(
            F.round(F.sum(weight * col("surprise")) / F.sum(weight), 9), lit(1.0)
        )

    importance = mean_surprisal("style").alias("presentation"), mean_surprisal(
        "feature"
    ).alias("content")
    means = ((F.sum(name) / F.max("on_pages")).alias(name) for name in count_cols[1:])
    return (
        histogram.withColumn("surprise", least(surprisal, lit(1.0)))
        .groupBy("node")
        .agg(*importance, *means)
    )


def _with_template_passages(
    trees: DataFrame, counts: DataFrame, threshold: float
) -> DataFrame:
    """Add a ``standing`` column with the hashes of each node's template passages."""
    sum_exprs = F.sum("pages"), F.sum("characters")
    nodes = (
        counts.filter(col("kind") == "node")
        .groupBy("node")
        .agg(*sum_exprs)
        .toDF("node", "node_pages", "node_size")
    )
    passages = (
        counts.filter(col("kind") == "passage").groupBy("node", "value").agg(*sum_exprs)
    )
    repeated = stage(
        passages.toDF("node", "value", "on_pages", "size").filter("on_pages > 1"),
        "passages",
    )
    frequent = join_skewed(repeated, nodes, ["node"], spread_by=["value"]).filter(
        "2 * on_pages > node_pages"
    )
    passage_struct = struct(
        "value", _normalized_surprisal(col("node_pages")).alias("surprise")
    )
    frequent_by_node = frequent.groupBy("node", "node_size").agg(
        collect_list(passage_struct).alias("all"), F.sum("size").alias("size")
    )
    template_candidates = frequent_by_node.filter("2 * size < node_size").select(
        "node", "all"
    )
    low_surprisal_hashes = F.filter(
        "all", lambda passage: passage.surprise < threshold * col("content")
    )["value"]
    template_hashes = coalesce(low_surprisal_hashes, array().cast("array<bigint>"))
    return (
        trees.join(template_candidates, "node", "left")
        .withColumn("standing", template_hashes)
        .drop("all")
    )


def _normalized_surprisal(node_pages: Column) -> Column:
    return try_divide(
        ln(node_pages / col("on_pages")), ln(least(node_pages, lit(ENTROPY_BASE)))
    )


def _classify_layout_boxes(counts: DataFrame, threshold: float) -> DataFrame:
    """Return each layout's page count, per-box ``keep`` mask and template passage hashes (``standing``)."""
    by_layout = counts.filter(col("kind") == "layout").groupBy(
        col("value").alias("layout")
    )
    layouts = by_layout.agg(
        F.sum("pages").alias("pages"), any_value("boxes").alias("boxes")
    )
    boxes = layouts.select("layout", "pages", posexplode("boxes")).select(
        "layout", "pages", "pos", "col.*"
    )
    nodes = _with_template_passages(_build_site_trees(counts), counts, threshold)
    scored_boxes = join_skewed(boxes, nodes, ["node"], spread_by=["layout"])
    box_struct = struct(
        "pos",
        "parent",
        "role",
        "presentation",
        "content",
        "characters",
        "link_characters",
    )
    template_hashes = flatten(collect_list("standing")).alias("standing")
    trees = scored_boxes.groupBy("layout", "pages").agg(
        sort_array(collect_list(box_struct)).alias("boxes"), template_hashes
    )
    keep_mask = map_texts(
        lambda: partial(map, partial(_main_text_mask, threshold=threshold)),
        "array<boolean>",
        "boxes",
    )
    return trees.select(
        "layout", col("pages").alias(GROUP_SIZE), keep_mask.alias("keep"), "standing"
    )


def _main_text_mask(boxes: list[dict], threshold: float) -> list[bool]:
    """Return a mask of the boxes in a layout that directly contain main text."""
    tree = [(box["parent"], box["role"]) for box in boxes]
    indices = range(len(boxes))
    in_article = _within_role_mask(tree, CONTENT)
    priors = _markup_priors(boxes, _within_role_mask(tree, FURNITURE), in_article)
    sizes = [
        box["characters"] if prior else 0
        for box, prior in zip(boxes, priors, strict=True)
    ]
    scores = [
        prior * _weighted_importance(box, box["content"])
        for box, prior in zip(boxes, priors, strict=True)
    ]
    # Duplicate articles look like template text, so boxes in a declared article are ranked by size alone.
    body_idx = max(
        indices, key=lambda i: sizes[i] * (1 if in_article[i] else scores[i])
    )
    min_score = threshold * scores[body_idx]

    # Score each subtree by combining its presentation importance with the length-weighted mean score of its boxes.
    subtree_sizes = list(sizes)
    weighted_sums = [sizes[i] * scores[i] for i in indices]
    keep_mask = [i in (0, body_idx) for i in indices]
    contains_body = list(keep_mask)
    for i in reversed(indices[1:]):
        box, parent = boxes[i], boxes[i]["parent"]
        keep_mask[i] = (
            contains_body[i]
            or subtree_sizes[i] > 0
            and _weighted_importance(box, weighted_sums[i] / subtree_sizes[i])
            >= min_score
        )
        subtree_sizes[parent] += subtree_sizes[i]
        weighted_sums[parent] += weighted_sums[i]
        contains_body[parent] |= contains_body[i]
    for i in indices[1:]:
        keep_mask[i] &= keep_mask[boxes[i]["parent"]]
    return [keep_mask[i] and sizes[i] > 0 and scores[i] >= min_score for i in indices]


def _weighted_importance(box: dict, content_importance: float) -> float:
    return (
        PRESENTATION_WEIGHT * box["presentation"]
        + (1 - PRESENTATION_WEIGHT) * content_importance
    )


def _within_role_mask(
    parents_and_roles: Iterable[tuple[int, str]], target_role: str
) -> list[bool]:
    """Return a mask of the boxes that have ``target_role`` or an ancestor with that role."""
    mask = []
    for parent, role in parents_and_roles:
        mask.append(role == target_role or parent >= 0 and mask[parent])
    return mask


def _markup_priors(
    boxes: list[dict], is_boilerplate: list[bool], in_article: list[bool]
) -> list[float]:
    """Compute a prior for each box from markup alone, ranging from 0 (definitely boilerplate) to 1.

    A declared article is trusted if it has at least a third of the page's prose; a smaller one may be a teaser.
    """
    prose_sizes = [
        0 if is_noise else box["characters"] - box["link_characters"]
        for box, is_noise in zip(boxes, is_boilerplate)
    ]
    article_sizes = [
        size * inside for size, inside in zip(prose_sizes, in_article, strict=True)
    ]
    content_sizes = (
        article_sizes if 3 * sum(article_sizes) >= sum(prose_sizes) else prose_sizes
    )
    return [
        size and size / box["characters"]
        for box, size in zip(boxes, content_sizes, strict=True)
    ]
