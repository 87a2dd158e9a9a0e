"""Lenient HTML parsing into a tree of block elements and text blocks, plus per-node feature extraction."""

import html
import re
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np

TEXT_TAG = "#text"
ROOT_TAG = "#page"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements grouped by their effect on text. All other elements are inline and only contribute their text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset(["body", "br", "hr"])
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
} | dict.fromkeys(["td", "th"], {"td", "th", "tr"})

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1\b[^>]*>|\Z)
            | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
            | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_WORD = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+)(?![\w-]{0,20}=)")


class Dom:
    """Flattened DOM of a batch of pages in document order. Node ``i``'s descendants span ``i + 1:end[i]``.

    ``TEXT_TAG`` leaves hold the text between two block boundaries, with entities decoded and whitespace collapsed.
    Text in scripts, styles, comments and form controls is ignored. Missing and unmatched end tags are tolerated.
    """

    def __init__(self, pages: Sequence[str]) -> None:
        self.tags: list[str] = []
        self.attributes: list[str] = []
        self.texts: list[str] = []
        self._places: list[list[int]] = []
        for page in pages:
            self._read(page)
        self.parent, self.depth, self.end, self.link_chars = np.array(self._places).T
        self.roots = np.flatnonzero(self.depth == 0)
        self.page = np.cumsum(self.depth == 0) - 1
        self.children = np.bincount(self.parent, self.depth > 0, len(self.tags))
        self.chars = np.array([len(text) for text in self.texts])

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def along_ancestors(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` over each node and its ancestors with ``np.minimum`` or ``np.maximum``."""
        ancestors = self.parent
        for _ in range(int(self.depth.max()).bit_length()):
            values = reducer(values, values[ancestors])
            ancestors = ancestors[ancestors]
        return values

    def _read(self, page: str) -> None:
        stack, open_tags = [len(self.tags)], Counter()
        self._add(ROOT_TAG, "", "", stack[0], 0)
        text_buffer: list[str] = []
        link_chars = 0
        link_depth = 0
        control_tag = ""
        control_depth = 0
        parts = _MARKUP.split(page) + [None, "", "br", ""]
        for text, closing, name, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=True
        ):
            if text and not control_tag:
                text_buffer.append(html.unescape(text))
                link_chars += len(text_buffer[-1]) if link_depth else 0
            tag = name.lower() if name else ""
            if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
                if text_buffer and (block := " ".join("".join(text_buffer).split())):
                    self._add(
                        TEXT_TAG,
                        "",
                        block,
                        stack[-1],
                        len(stack),
                        min(link_chars, len(block)),
                    )
                text_buffer, link_chars = [], 0
                if closing:
                    while open_tags[tag] and self._close(stack, open_tags) != tag:
                        pass
                elif tag in _BLOCK_TAGS:
                    while (
                        top_tag := self.tags[stack[-1]]
                    ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(top_tag, ()):
                        self._close(stack, open_tags)
                    self._add(tag, attributes, "", stack[-1], len(stack))
                    stack.append(len(self.tags) - 1)
                    open_tags[tag] += 1
                link_depth = link_depth if len(stack) >= link_depth else 0
                control_tag = control_tag if len(stack) >= control_depth else ""
            elif tag == "a":
                link_depth = len(stack) if "href" in attributes.lower() else 0
            elif closing and tag == control_tag:
                control_tag = ""
            elif tag in _CONTROL_TAGS and not (
                control_tag or closing or attributes.endswith("/")
            ):
                control_tag, control_depth = tag, len(stack)
        while stack:
            self._close(stack, open_tags)

    def _add(
        self,
        tag: str,
        attributes: str,
        text: str,
        parent: int,
        depth: int,
        link_chars: int = 0,
    ) -> None:
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.texts.append(text)
        self._places.append([parent, depth, len(self.tags), link_chars])

    def _close(self, stack: list[int], open_tags: Counter) -> str:
        node = stack.pop()
        self._places[node][2] = len(self.tags)
        open_tags[self.tags[node]] -= 1
        return self.tags[node]


def node_tokens(tag: str, attributes: str) -> list[str]:
    """Return an element's tag token, e.g. ``<nav>``, followed by the distinct words in its attribute values."""
    return [
        f"<{tag}>",
        *dict.fromkeys(word.lower() for word in _ATTRIBUTE_WORD.findall(attributes)),
    ]


def node_features(dom: Dom, token_scores: Mapping[str, float]) -> np.ndarray:
    """Build the ``(n_features, n_nodes)`` matrix. ``token_scores`` maps known tokens to their content log-odds."""
    markup = _markup_features(dom, token_scores)
    layout = _layout_features(dom, markup["is_title"])
    features = markup | layout
    features |= {
        f"parent_{name}": values[dom.parent] for name, values in features.items()
    }
    features |= {
        f"grandparent_{name}": values[dom.parent[dom.parent]]
        for name, values in layout.items()
    }
    features |= _inherited_features(dom, features) | _size_features(dom)
    return np.array(list(features.values()), np.float32)


def _markup_features(
    dom: Dom, token_scores: Mapping[str, float]
) -> dict[str, np.ndarray]:
    """Compute features from each node's tag and attribute tokens."""
    elements = list(zip(dom.tags, dom.attributes, strict=True))
    features = {}
    for tag, attributes in set(elements):
        tag_score, *scores = (
            token_scores.get(token, 0.0) for token in node_tokens(tag, attributes)
        )
        features[tag, attributes] = (
            tag_score,
            min([0, *scores]),
            max([0, *scores]),
            tag in HEADING_TAGS,
            tag == "h1",
        )
    columns = np.array([features[element] for element in elements]).T
    return dict(
        zip(
            ("tag_score", "worst_token", "best_token", "is_heading", "is_title"),
            columns,
            strict=True,
        )
    )


def _layout_features(dom: Dom, is_title: np.ndarray) -> dict[str, np.ndarray]:
    """Compute text and link distribution features.

    "Prose" is the non-link text in a node's own paragraphs. The "core" is the node with the most prose on its page.
    """
    parent = dom.parent
    chars = dom.subtree_sum(dom.chars)
    blocks = dom.subtree_sum(dom.chars > 0)
    container = np.where(blocks[parent] <= dom.children[parent], parent[parent], parent)
    prose_chars = np.bincount(container, dom.chars - dom.link_chars, len(parent))
    prose_share = (
        prose_chars
        / np.maximum(np.maximum.reduceat(prose_chars, dom.roots), 1)[dom.page]
    )
    return {
        "link_density": dom.subtree_sum(dom.link_chars) / np.maximum(chars, 1),
        "page_share": chars / np.maximum(chars[dom.roots[dom.page]], 1),
        "prose_share": prose_share,
        "holds_core": dom.subtree_sum(prose_share == 1) > 0,
        "holds_title": dom.subtree_sum(is_title) > 0,
    }


def _inherited_features(
    dom: Dom, features: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Aggregate features over each node's ancestors and compute its distance from the title and core nodes."""
    wraps_article = features["holds_core"] & features["holds_title"]
    title_counts = np.cumsum(features["is_title"])
    return {
        "worst_tag_above": dom.along_ancestors(np.minimum, features["tag_score"]),
        "best_tag_above": dom.along_ancestors(
            np.maximum, np.where(dom.depth > 0, features["tag_score"], 0)
        ),
        "worst_token_above": dom.along_ancestors(
            np.minimum, np.where(wraps_article, 0, features["worst_token"])
        ),
        "best_token_above": dom.along_ancestors(np.maximum, features["best_token"]),
        "inside_core": dom.along_ancestors(np.maximum, features["prose_share"] == 1),
        "depth": dom.depth,
        "levels_from_title": dom.depth
        - dom.along_ancestors(np.maximum, dom.depth * features["holds_title"]),
        "levels_from_core": dom.depth
        - dom.along_ancestors(np.maximum, dom.depth * features["holds_core"]),
        "titles_before": title_counts - title_counts[dom.roots[dom.page]],
    }


def _size_features(dom: Dom) -> dict[str, np.ndarray]:
    """Compute each node's subtree size and text density, and its size and position relative to its siblings."""
    parent = dom.parent
    nodes = np.arange(len(dom.parent))
    chars = dom.subtree_sum(dom.chars)
    blocks = dom.subtree_sum(dom.chars > 0)
    return {
        "is_text": dom.chars > 0,
        "chars": chars,
        "blocks": blocks,
        "children": dom.children,
        "chars_per_block": chars / np.maximum(blocks, 1),
        "chars_per_node": chars / (dom.end - nodes),
        "siblings": dom.children[parent],
        "mean_sibling_chars": chars[parent] / np.maximum(dom.children[parent], 1),
        "share_among_siblings": chars / np.maximum(chars[parent], 1),
        "place_among_siblings": (nodes - parent) / (dom.end[parent] - parent),
        "later_sibling_nodes": dom.end[parent] - dom.end,
    }
