"""Main-text extraction with a site style tree (Yi, Liu and Li 2003).

The pages of a host are merged into one tree, where each node is an element path. Boilerplate has low entropy: a node
whose children always have the same structure has low presentation importance, and a node with recurring text blocks
has low content importance. The two scores are combined bottom-up, and branches that score far below the page's main
branch are pruned.

The tree is a DataFrame with one row per node, built by aggregation, so a host's pages are never collected in one place.
Entropy cannot detect boilerplate that varies per page, such as comments and rotating ads, and gives no signal for
single-page hosts. Each branch is therefore also weighted by the page's markup (see :func:`compute_markup_weights`).
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.llm.furniture import compute_markup_weights
from signalmill.llm.html_pages import Page
from signalmill.llm.workers import Columns, map_texts
from signalmill.operators.joins import Lookup, lookup_join
from signalmill.session import materialize

# Gamma in the paper: the more styles a node has, the less its descendants contribute to its importance.
ATTENUATION = 0.9
HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# `layout` is the hash of a page's node list. Pages rendered from the same template share it.
OUTLINE_SCHEMA = (
    "layout LONG, nodes ARRAY<LONG>, parents ARRAY<INT>, styles ARRAY<LONG>, "
    "features ARRAY<STRUCT<branch: INT, feature: LONG>>"
)
CONTENT_SCHEMA = (
    "page_id LONG, url STRING, layout LONG, weights ARRAY<DOUBLE>, chars ARRAY<LONG>, "
    "blocks ARRAY<STRUCT<branch: INT, text: STRING>>"
)


def _hash(content: str | np.ndarray, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(content, seed) >> 1


def _parse_pages(
    batch: pa.RecordBatch,
) -> tuple[list[Page], list[int], list[list[int]]]:
    """Return the parsed pages, layout hashes and node hashes. A page without a host is treated as its own site."""
    pages, paths = [], []
    for host, html in zip(batch["host"].to_pylist(), batch["text"].to_pylist()):
        page, nodes = Page(html), [_hash(host or html)]
        for branch in page.branches[1:]:
            nodes.append(_hash(branch.step, nodes[branch.parent]))
        pages.append(page)
        paths.append(nodes)
    return pages, [_hash(np.array(nodes)) for nodes in paths], paths


def _extract_outlines(batch: pa.RecordBatch) -> Columns:
    pages, layouts, nodes = _parse_pages(batch)
    parents = [[branch.parent for branch in page.branches] for page in pages]
    styles = [
        [_hash("/".join(branch.children)) for branch in page.branches] for page in pages
    ]
    features = [
        list({(branch, _hash(text)) for branch, text in page.blocks}) for page in pages
    ]
    return [layouts, nodes, parents, styles, features]


def _extract_contents(batch: pa.RecordBatch) -> Columns:
    pages, layouts, _ = _parse_pages(batch)
    weights = [compute_markup_weights(page) for page in pages]
    char_counts = [[branch.chars for branch in page.branches] for page in pages]
    return [
        batch["page_id"],
        batch["url"],
        layouts,
        weights,
        char_counts,
        [page.blocks for page in pages],
    ]


def build_site_style_tree(outlines: DataFrame) -> DataFrame:
    """Aggregate the page count, distinct style count, style entropy and mean block entropy for each ``node``."""
    page_count = F.sum("count")
    presentation_stats = (
        outlines.select(
            F.inline(F.arrays_zip("nodes", "styles")).alias("node", "style")
        )
        .groupBy("node", "style")
        .count()
        .groupBy("node")
        .agg(
            page_count.alias("pages"),
            F.count("*").alias("styles"),
            (
                F.ln(page_count) - F.sum(F.col("count") * F.ln("count")) / page_count
            ).alias("style_entropy"),
        )
    )
    content_stats = (
        outlines.select("nodes", F.inline("features"))
        .groupBy(F.get("nodes", "branch").alias("node"), "feature")
        .count()
        .groupBy("node")
        .agg(F.avg(F.ln("count")).alias("block_entropy"))
    )
    return presentation_stats.join(content_stats, "node", "left")


def compute_composite_importance(branches: list[dict]) -> list[float]:
    """Score each branch of a layout from 0 to 1 using its node statistics. Parents must precede their children.

    The score is the greater of the branch's content importance and a weighted average of its presentation importance
    and the mean score of its children and own content.
    """
    max_entropy = math.log(branches[0]["pages"]) or 1
    child_scores = [[] for _ in branches]
    importance = [0.0] * len(branches)
    for index, branch in reversed(list(enumerate(branches))):
        text_scores = (
            []
            if branch["block_entropy"] is None
            else [max(0.0, 1 - branch["block_entropy"] / max_entropy)]
        )
        weight = ATTENUATION ** branch["styles"]
        scores = child_scores[index] + text_scores
        composite = (1 - weight) * branch["style_entropy"] / max_entropy + weight * sum(
            scores
        ) / (len(scores) or 1)
        importance[index] = round(max([composite, *text_scores]), 9)
        if index:
            child_scores[branch["parent"]].append(importance[index])
    return importance


def _compute_layout_importance(outlines: DataFrame) -> DataFrame:
    @F.arrow_udf("array<double>")
    def compute_importance(layouts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_composite_importance(branches.as_py()) for branches in layouts],
            pa.list_(pa.float64()),
        )

    layouts = outlines.select("layout", "nodes", "parents").distinct()
    branches = layouts.select(
        "layout", F.posexplode(F.arrays_zip("nodes", "parents"))
    ).select(
        "layout",
        "pos",
        F.col("col.nodes").alias("node"),
        F.col("col.parents").alias("parent"),
    )
    branch_stats = F.struct(
        "pos", "parent", "pages", "styles", "style_entropy", "block_entropy"
    )
    return (
        lookup_join(branches, build_site_style_tree(outlines), ["node"])
        .groupBy("layout")
        .agg(F.sort_array(F.collect_list(branch_stats)).alias("branches"))
        .select("layout", compute_importance("branches").alias("importance"))
    )


def _select_main_text(pages: DataFrame, min_importance: float) -> DataFrame:
    """Concatenate the blocks whose importance and markup weight pass the threshold relative to the main branch.

    The main branch has the most text weighted by importance and markup, or by markup alone if all content is repeated.
    """

    def score_branch(weight: Column, branch: Column) -> Column:
        return weight * F.get("chars", branch) * (F.get("importance", branch) + 0.01)

    def is_main_content(block: Column) -> Column:
        is_important = F.get("importance", block.branch) >= min_importance * F.get(
            "importance", "main"
        )
        return is_important & (
            F.get("weights", block.branch) > min_importance * F.get("weights", "main")
        )

    return (
        pages.withColumn("worth", F.transform("weights", score_branch))
        .withColumn(
            "main", (F.array_position("worth", F.array_max("worth")) - 1).cast("int")
        )
        .select(
            "page_id",
            "url",
            F.array_join(F.filter("blocks", is_main_content)["text"], "\n").alias(
                "text"
            ),
        )
    )


def extract_main_text(pages: DataFrame, min_importance: float = 0.35) -> DataFrame:
    """Extract the main text from ``(page_id, url, html)`` rows, returning ``(page_id, url, text, n_chars)``.

    A branch is kept if it has at least ``min_importance`` times the importance of the page's main branch. Character
    references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.

    Null or empty HTML produces empty text, malformed markup is parsed on a best-effort basis, and long pages are not
    truncated. Pages without a host are scored independently. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    sources = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.lower(F.regexp_extract("url", HOST_PATTERN, 1)).alias("host"),
        F.coalesce("html", F.lit("")).alias("text"),
    )
    importance = Lookup(
        _compute_layout_importance(
            materialize(map_texts(sources, _extract_outlines, OUTLINE_SCHEMA))
        )
    )
    # Re-parsing the pages is cheaper than materializing their blocks.
    contents = map_texts(sources, _extract_contents, CONTENT_SCHEMA)
    texts = _select_main_text(
        importance.join(contents, ["layout"], "left"), min_importance
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
