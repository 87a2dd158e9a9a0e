"""Main text extraction from web pages using gradient-boosted trees over DOM nodes.

The model scores how likely each element and text block is to contain main text. Decoding then selects the
highest-scoring set of nodes per page, with the constraint that a node is selected only if its parent is.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, xxhash64

from flowloom.errors import InputError
from flowloom.llm.boosting import BoostedTrees, fit_boosted_trees
from flowloom.llm.dom import HEADING_TAGS, Dom, node_features, node_tokens
from flowloom.llm.frames import (
    bounded_sample,
    stored,
    sanitize_text,
    with_struct_fields,
)
from flowloom.llm.page_layouts import labelled_page
from flowloom.llm.tasks import map_texts

MAX_TOKENS = 5000
_NODES_PER_PAGE = 200
_UNKNOWN_LABEL = -1


@dataclass(frozen=True)
class Extractor:
    """Fitted model: main text log-odds for the most frequent tags and attribute words, and the node-scoring trees."""

    token_scores: dict[str, float]
    trees: BoostedTrees


def fit_extractor(
    pages: DataFrame,
    main_text: str | None = None,
    sample_pages: int = 300,
    layouts: int = 1000,
    seed: int = 42,
) -> Extractor:
    """Train on the ``html`` of up to ``sample_pages`` pages, sampled by seeded hash, plus ``layouts`` synthetic pages.

    ``main_text`` optionally names a ground-truth column. Pages without ground truth are weakly labelled from their
    markup: if a page has a single ``article`` containing most of its text, that article's own paragraphs are
    positive and content outside it is negative. Each page contributes at most 200 nodes to bound training cost.
    """
    ground_truth = col(main_text) if main_text else lit(None)
    sample = pages.select(
        sanitize_text("html").alias("html"),
        ground_truth.cast("string").alias("main_text"),
    )
    sample = bounded_sample(sample, "html", sample_pages, seed)
    seeds = pages.sparkSession.range(layouts).select(
        xxhash64(lit(seed), "id").cast("string").alias("seed")
    )
    synthetic_page = map_texts(
        col("seed"), _generate_synthetic_pages, "html string, main_text string"
    )
    examples = stored(
        sample.unionByName(with_struct_fields(seeds, synthetic_page).drop("seed")),
        "pages",
    )

    token_scores = _token_scores(examples)

    def build_labelled_features(
        dom: Dom, nodes: np.ndarray, labels: np.ndarray
    ) -> dict:
        matrix = np.vstack([labels[nodes], node_features(dom, token_scores)[:, nodes]])
        return {
            "nodes": [matrix.T.astype(np.float32).tobytes()],
            "width": [len(matrix)],
        }

    rows = sorted(
        _map_examples(
            examples, build_labelled_features, "nodes binary, width bigint"
        ).collect()
    )
    if not rows:
        raise InputError("No page is labelled; give main texts or allow some layouts")
    matrix = np.vstack(
        [np.frombuffer(row.nodes, np.float32).reshape(-1, row.width) for row in rows]
    ).T.copy()
    return Extractor(token_scores, fit_boosted_trees(matrix[1:], matrix[0], seed=seed))


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add a ``text`` column with the content blocks of each row's full ``html``, one per line in document order.

    Null pages, empty pages and pages without main text yield an empty string. Malformed HTML is parsed on a
    best-effort basis. Duplicate rows and null ids get no special handling, and empty input gives empty output.
    No shuffle is required.
    """

    def extract_batch(html_pages: list[str]) -> list[list[str]]:
        dom = Dom(html_pages)
        is_content = select_content_nodes(
            dom, extractor.trees.log_odds(node_features(dom, extractor.token_scores))
        )
        blocks = np.flatnonzero(is_content & (dom.chars > 0))
        blocks_by_page = np.split(blocks, np.searchsorted(blocks, dom.roots[1:]))
        return [
            [
                "\n".join([dom.texts[node] for node in nodes.tolist()])
                for nodes in blocks_by_page
            ]
        ]

    return with_struct_fields(
        pages, map_texts(sanitize_text("html"), extract_batch, "text string")
    )


def select_content_nodes(dom: Dom, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total log-odds, selecting a node only if its parent is selected.

    A node's score is its own log-odds plus the positive scores of its children. A node that scores
    exactly zero is dropped.
    """
    scores = log_odds.tolist()
    parents = dom.parent.tolist()
    for node in np.flatnonzero(dom.depth > 0)[::-1].tolist():
        if scores[node] > 0:
            scores[parents[node]] += scores[node]
    return dom.along_ancestors(np.minimum, np.array(scores)) > 0


def node_labels(dom: Dom, main_text: str | None) -> np.ndarray:
    """Label each node of a single page: 1 if it contains main text, 0 if not, and -1 if unknown."""
    if main_text is not None:
        lines = {" ".join(line.split()) for line in main_text.split("\n")} - {""}
        return (
            dom.subtree_sum(np.array([text in lines for text in dom.texts])) > 0
        ).astype(int)
    tags = np.array(dom.tags)
    nodes = np.arange(len(dom.tags))
    chars = dom.subtree_sum(dom.chars)
    articles = np.flatnonzero(tags == "article")
    if len(articles) != 1 or 2 * chars[articles[0]] <= chars[0]:
        return np.full(len(nodes), _UNKNOWN_LABEL)
    is_plain = np.isin(tags, ["p", *HEADING_TAGS]) & np.array(
        [not attributes for attributes in dom.attributes]
    )
    is_paragraph = is_plain & (dom.parent == articles[0])
    ambiguous = ((nodes >= articles[0]) & (nodes < dom.end[articles[0]])) | (
        tags[dom.parent] == "h1"
    )
    main, unknown = (
        dom.subtree_sum(mask & (dom.chars > 0)) > 0
        for mask in (is_paragraph[dom.parent], ambiguous)
    )
    return np.select([main, unknown], [1, _UNKNOWN_LABEL], 0)


def _generate_synthetic_pages(seeds: list[str]) -> list[tuple[str, ...]]:
    return list(zip(*(labelled_page(int(seed)) for seed in seeds), strict=True))


def _token_scores(examples: DataFrame) -> dict[str, float]:
    def build_labelled_tokens(dom: Dom, nodes: np.ndarray, labels: np.ndarray) -> dict:
        return {
            "tokens": [
                node_tokens(dom.tags[node], dom.attributes[node]) for node in nodes
            ],
            "main": labels[nodes],
        }

    tokens = _map_examples(
        examples, build_labelled_tokens, "tokens array<string>, main bigint"
    )
    counts = tokens.select(explode("tokens").alias("token"), "main").groupBy("token")
    counts = counts.agg(F.sum("main").alias("main"), count("*").alias("n"))
    top_tokens = counts.orderBy(desc("n"), "token").limit(MAX_TOKENS)
    return dict(
        top_tokens.selectExpr(
            "token", "greatest(-3D, least(3D, ln((main + 1) / (n - main + 1))))"
        ).collect()
    )


def _map_examples(examples: DataFrame, build_columns, schema: str) -> DataFrame:
    """Apply ``build_columns(dom, nodes, labels)`` to an evenly spaced sample of each page's labelled nodes."""

    def process_partition(batches):
        for batch in batches:
            for page in batch.to_pylist():
                dom = Dom([page["html"]])
                labels = node_labels(dom, page["main_text"])
                labelled = np.flatnonzero(labels != _UNKNOWN_LABEL)
                if len(labelled):
                    yield pa.record_batch(
                        build_columns(
                            dom,
                            labelled[:: -(-len(labelled) // _NODES_PER_PAGE)],
                            labels,
                        )
                    )

    return examples.mapInArrow(process_partition, schema)
