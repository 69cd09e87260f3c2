"""Main text extraction using site style trees (Yi, Liu and Li, "Eliminating noisy information", 2003).

The DOMs of a host's pages are merged by node path. The merge uses partial aggregation, so even a host with a
third of all pages causes no task skew. Each node of the merged tree gets two importance scores from 0 to 1,
both based on entropy normalized by that of a uniform distribution over the site:

``presentation``
    How much the layout of its child elements varies between pages.
``content``
    One minus the entropy of its text runs' distribution over the pages. Link text scores zero.

Boilerplate is repetitive in both respects, while articles are not. Each page is pruned of the subtrees whose
importance is low relative to its main text. Entropy can't distinguish reader comments from an article, and gives
no signal on a single-page site. Elements marked up as menus, ads or similar are therefore dropped, and the
remaining nodes are restricted to the article's subtree.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    sqrt,
    struct,
    when,
    xxhash64,
)

from hazeline.llm.page_tree import Node, Page, stable_hash
from hazeline.llm.tasks import (
    Batches,
    make_arrow_udf,
    configure_executors,
    sanitize_text,
)
from hazeline.operators.frames import skew_join
from hazeline.sources.scratch import checkpointed

# Style trees with up to this many nodes in total (20 bytes each) are broadcast. Larger ones are joined to the pages.
MAX_BROADCAST_NODES = 2_000_000

_METRIC_COLUMNS = ["presentation", "content", "usual_length"]
_FEATURE_KEY = ["site", "node", "is_style", "feature"]
_FEATURE_SCHEMA = "site long, node long, is_style boolean, feature long, length long, plain long, pages long"
# Text on this many pages counts as pure boilerplate regardless of site size, which also catches rotating ads.
_TEMPLATE_PAGES = 16
# How much a varied presentation compensates for repeated content.
_PRESENTATION_WEIGHT = 0.25

NodeMetrics = tuple[float, float, float]


def build_style_trees(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Build each host's style tree: importance scores and ``usual_length`` for every ``node`` on two or more pages."""
    configure_executors(pages.sparkSession)
    host_pages_df = pages.select(
        _extract_host(url_column).alias("host"), sanitize_text(html_column)
    ).where("host != ''")
    features_df = host_pages_df.mapInArrow(_count_features, _FEATURE_SCHEMA).groupBy(
        _FEATURE_KEY
    )
    features_df = features_df.agg(
        F.max("length").alias("length"),
        F.max("plain").alias("plain"),
        F.sum("pages").alias("n"),
    )

    # Weight text runs by the square root of their page count, so a duplicated article doesn't look like boilerplate.
    n = col("n")
    is_style = col("is_style")
    weight = sqrt("n")
    nodes_df = checkpointed(
        features_df.groupBy("site", "node")
        .agg(
            F.sum(when(is_style, n)).alias("pages"),
            F.sum(when(is_style, n * log(n))).alias("style_repetition"),
            F.sum(weight * col("length")).alias("text"),
            F.sum(weight * col("plain")).alias("plain_text"),
            F.sum(weight * col("plain") * _max_entropy(n)).alias("text_entropy"),
            F.sum(n * col("length")).alias("all_text"),
        )
        .where("pages > 1")
    )
    sites_df = nodes_df.where("node = site").select(
        "site", _max_entropy(col("pages")).alias("unit")
    )
    return skew_join(nodes_df, sites_df, ["site"]).selectExpr(
        "node",
        "float(round(least((ln(pages) - style_repetition / pages) / unit, 1), 6)) AS presentation",
        "float(round(zeroifnull(try_divide(plain_text - text_entropy / unit, text)), 6)) AS content",
        "float(all_text / pages) AS usual_length",
    )


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.6,
    use_markup: bool = True,
    url_column: str = "url",
    html_column: str = "html",
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Add a ``text`` column with each page's article, with HTML entities decoded and whitespace collapsed.

    Text is dropped if its importance is below ``threshold`` times that of the page's main text. If
    ``use_markup`` is false, only the style trees are used, and hints from tag and class names are ignored.

    Null or empty HTML gives an empty text, malformed HTML is parsed on a best-effort basis, and long pages are
    not truncated. A page whose URL is null or has no host is treated as a single-page site. Duplicate rows are
    preserved, and pages that are only copies of each other keep their article. Empty input gives empty output.
    An existing ``text`` column is replaced; other columns are unchanged.
    """
    spark = pages.sparkSession
    pruner = _BoilerplatePruner(threshold, use_markup)
    host = _extract_host(url_column)
    html = sanitize_text(html_column)
    trees_df = checkpointed(build_style_trees(pages, url_column, html_column))
    if trees_df.count() <= max_broadcast_nodes:
        node_ids, *metrics = (
            column.to_numpy() for column in trees_df.toArrow().sort_by("node").columns
        )
        prune = partial(
            pruner.by_whole_trees, nodes=node_ids, measures=np.column_stack(metrics)
        )
        return pages.withColumn(
            "text", make_arrow_udf(spark, prune, "string")(host, html)
        )

    page_key = xxhash64(host, html).alias("page")
    node_ids_udf = make_arrow_udf(spark, _extract_node_ids, "array<long>")
    page_nodes_df = pages.select(
        page_key, explode(node_ids_udf(host, html)).alias("node")
    ).distinct()
    page_metrics_df = (
        skew_join(page_nodes_df, trees_df, ["node"])
        .groupBy("page")
        .agg(collect_list(struct("node", *_METRIC_COLUMNS)))
    )
    rows_df = pages.select(struct("*").alias("row"), page_key)
    rows_df = skew_join(rows_df, page_metrics_df.toDF("page", "tree"), ["page"], "left")
    prune = make_arrow_udf(spark, pruner.by_own_parts, "string")
    text = prune(
        _extract_host(f"row.{url_column}"), sanitize_text(f"row.{html_column}"), "tree"
    )
    return rows_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _max_entropy(n_pages: Column) -> Column:
    return log(least(n_pages, lit(_TEMPLATE_PAGES)))


def _extract_host(url_column: str) -> Column:
    return lower(
        regexp_extract(
            sanitize_text(url_column),
            r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)",
            1,
        )
    )


def _parse_pages(hosts: pa.Array, html: pa.Array) -> Iterator[Page]:
    return map(Page, html.to_pylist(), hosts.to_pylist())


def _extract_node_ids(hosts: pa.Array, html: pa.Array) -> pa.Array:
    return pa.array(
        [[node.id for node in page.nodes] for page in _parse_pages(hosts, html)],
        pa.list_(pa.int64()),
    )


def _count_features(batches: Batches) -> Batches:
    """Count, per batch, the pages on which each node has a given style or text run."""
    for batch in batches:
        counts = Counter()
        for page in _parse_pages(*batch.columns):
            site_id, features = page.nodes[0].id, set()
            for node in page.nodes:
                features.add(
                    (site_id, node.id, True, stable_hash(",".join(node.style)), 0, 0)
                )
                for text, is_link in dict(node.texts).items():
                    features.add(
                        (
                            site_id,
                            node.id,
                            False,
                            stable_hash(text),
                            len(text),
                            0 if is_link else len(text),
                        )
                    )
            counts.update(features)
        columns = [*zip(*counts, strict=True), list(counts.values())]
        yield pa.record_batch(
            list(map(pa.array, columns)), [*_FEATURE_KEY, "length", "plain", "pages"]
        )


@dataclass(frozen=True)
class _BoilerplatePruner:
    threshold: float
    use_markup: bool

    def by_whole_trees(
        self, hosts: pa.Array, html: pa.Array, nodes: np.ndarray, measures: np.ndarray
    ) -> pa.Array:
        """Extract each page's main text using the sorted node ids and metrics of all style trees."""

        def get_metrics(node_id: int) -> NodeMetrics | None:
            index = nodes.searchsorted(node_id)
            return (
                measures[index].tolist()
                if index < len(nodes) and nodes[index] == node_id
                else None
            )

        return pa.array(
            [self._main_text(page, get_metrics) for page in _parse_pages(hosts, html)],
            pa.string(),
        )

    def by_own_parts(
        self, hosts: pa.Array, html: pa.Array, page_metrics: pa.Array
    ) -> pa.Array:
        """Extract each page's main text using the node metrics joined to that page."""
        trees = (
            {row["node"]: [row[name] for name in _METRIC_COLUMNS] for row in rows or []}
            for rows in page_metrics.to_pylist()
        )
        pages = zip(_parse_pages(hosts, html), trees, strict=True)
        return pa.array(
            [self._main_text(page, tree.get) for page, tree in pages], pa.string()
        )

    def _main_text(
        self, page: Page, get_metrics: Callable[[int], NodeMetrics | None]
    ) -> str:
        nodes = _drop_boilerplate_nodes(page.nodes) if self.use_markup else page.nodes
        lengths = {node: sum(len(text) for text, _ in node.texts) for node in nodes}
        node_scores, subtree_scores, weighted_lengths = _compute_importances(
            nodes, lengths, get_metrics
        )
        if not weighted_lengths:
            return ""
        # Prefer text marked up as an article, unless it is untitled and short, such as a teaser.
        article_nodes = [
            node for node in weighted_lengths if self.use_markup and node.in_article
        ]
        is_short_article = 4 * sum(map(weighted_lengths.get, article_nodes)) <= sum(
            weighted_lengths.values()
        )
        main_node = max(
            [node for node in article_nodes if node.has_title]
            or (weighted_lengths if is_short_article else article_nodes),
            key=weighted_lengths.get,
        )
        min_score = self.threshold * node_scores[main_node]
        important_nodes = {
            node
            for node in weighted_lengths
            if node_scores[node] >= min_score
            or (self.use_markup and node.tag == "article")
        }

        # Prune a low-importance subtree entirely, unless it contains a node that is significant on its own.
        protected_nodes = set()
        for node in important_nodes:
            if lengths[node] >= lengths[main_node] / 10 or (
                self.use_markup and (node.in_article or node.has_title)
            ):
                _add_with_ancestors(protected_nodes, node)
        unpruned_nodes = {None}
        for node in nodes:
            if node.parent in unpruned_nodes and (
                node in protected_nodes or subtree_scores[node] >= min_score
            ):
                unpruned_nodes.add(node)
        content_nodes = unpruned_nodes & important_nodes
        return page.text_of(
            content_nodes
            & _find_article_nodes(nodes, content_nodes, main_node, weighted_lengths)
            if self.use_markup
            else content_nodes
        )


def _find_article_nodes(
    nodes: list[Node],
    content_nodes: set[Node],
    main_node: Node,
    weighted_lengths: dict[Node, float],
) -> set[Node]:
    """Return the nodes in the main text's article element, or else in the smallest subtree that also has its title.

    Without article markup, siblings with the same label may continue the article. If they share only a tag, the
    style tree must show that they typically hold substantial important text. Without a title, any node qualifies.
    """
    title_ancestors = set()
    title_nodes = [
        node
        for node in nodes[: nodes.index(main_node) + 1]
        if node.has_title and node in content_nodes
    ]
    _add_with_ancestors(title_ancestors, title_nodes[-1] if title_nodes else nodes[0])
    article_root = main_node
    while not (
        article_root.is_article
        if main_node.in_article
        else article_root in title_ancestors
    ):
        article_root = article_root.parent
    article_nodes = {article_root}
    significant_nodes = set()
    for node in content_nodes:
        if weighted_lengths[node] >= weighted_lengths[main_node] / 10:
            _add_with_ancestors(significant_nodes, node)
    for node in nodes:
        is_matching_sibling = not article_root.is_article and (
            node.parent,
            node.label,
        ) == (article_root.parent, article_root.label)
        if node.parent in article_nodes or (
            is_matching_sibling
            and (node.label != node.tag or node in significant_nodes)
        ):
            article_nodes.add(node)
    return article_nodes


def _compute_importances(
    nodes: list[Node],
    lengths: dict[Node, int],
    get_metrics: Callable[[int], NodeMetrics | None],
) -> tuple[dict[Node, float], dict[Node, float], dict[Node, float]]:
    """Return each node's own-text importance, subtree importance and importance-weighted average text length."""
    node_scores = {}
    subtree_scores = {}
    weighted_lengths = {}
    child_score_sums = defaultdict(float)
    descendant_lengths = defaultdict(int)
    for node in reversed(nodes):
        presentation, content, avg_length = get_metrics(
            node.id
        ) or _unique_node_metrics(node, lengths[node])
        boost = _PRESENTATION_WEIGHT * presentation
        subtree_length = lengths[node] + descendant_lengths[node]
        mean_score = (content * lengths[node] + child_score_sums[node]) / max(
            subtree_length, 1
        )
        node_scores[node], subtree_scores[node] = content + boost * (
            1 - content
        ), mean_score + boost * (1 - mean_score)
        child_score_sums[node.parent] += subtree_scores[node] * subtree_length
        descendant_lengths[node.parent] += subtree_length
        if lengths[node]:
            weighted_lengths[node] = node_scores[node] * avg_length
    return node_scores, subtree_scores, weighted_lengths


def _unique_node_metrics(node: Node, length: int) -> NodeMetrics:
    """Return the metrics for a node that appears on no other page of its site."""
    return (
        1.0,
        sum(len(text) for text, is_link in node.texts if not is_link) / max(length, 1),
        length,
    )


def _drop_boilerplate_nodes(nodes: list[Node]) -> list[Node]:
    """Drop subtrees marked up as boilerplate. A form or ``<div>`` that only wraps the titled article is kept."""
    article_ancestors, title_ancestors = set(), set()
    for node in nodes:
        if node.tag == "main" or node.has_title:
            _add_with_ancestors(
                article_ancestors if node.in_article else title_ancestors, node
            )
    wrappers = {
        node
        for node in article_ancestors
        if node.tag in ("article", "div", "form", "main")
    }
    wrappers |= {node for node in title_ancestors if node.tag == "form"}
    retained_nodes = {None}
    for node in nodes:
        if node.parent in retained_nodes and (node in wrappers or not node.is_aside):
            retained_nodes.add(node)
    return [node for node in nodes if node in retained_nodes]


def _add_with_ancestors(nodes: set[Node], node: Node | None) -> None:
    while node and node not in nodes:
        nodes.add(node)
        node = node.parent
