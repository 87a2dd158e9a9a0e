"""Brute-force reference implementations of the corpus operators, for small inputs."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations, pairwise


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def classes(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to its connected component id (the smallest reachable id) and its degree."""
    neighbours = {node: set() for node in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(neighbours):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in component_ids:
                component_ids[node] = root
                frontier += neighbours[node]
    return {
        node: (component_ids[node], len(adjacent))
        for node, adjacent in neighbours.items()
    }


def jaccard_clusters(
    texts: dict[int, str | None], threshold: float = 0.8
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        if text is not None:
            words = re.findall(r"[^\W_]+", text.lower())
            shingle_sets[doc_id] = (
                {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
                if words
                else {text}
            )
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
        )
        if len(left) / len(right) >= threshold
        and (overlap := len(left & right)) / (len(left) + len(right) - overlap)
        >= threshold
    ]
    return [
        (doc_id, cluster_id, degree, doc_id == cluster_id)
        for doc_id, (cluster_id, degree) in classes(texts, edges).items()
    ]


def cosine_clusters(rows: list[tuple], threshold: float = 0.98) -> list[tuple]:
    vector_groups = defaultdict(list)
    for vec_id, vector, label in rows:
        if (
            label is not None
            and vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            vector_groups[label, len(vector)].append(
                (vec_id, vector, sum(x * x for x in vector))
            )
    edges = [
        (left_id, right_id)
        for members in vector_groups.values()
        for (left_id, left, left_norm_sq), (
            right_id,
            right,
            right_norm_sq,
        ) in combinations(members, 2)
        if sum(map(float.__mul__, left, right))
        / math.sqrt(left_norm_sq * right_norm_sq)
        >= threshold
    ]
    components = classes([row[0] for row in rows], edges)
    return [
        (vec_id, degree, cluster_id, vec_id == cluster_id)
        for vec_id, (cluster_id, degree) in components.items()
    ]


def remove_repeated_substrings(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte spans and the remaining bytes for each document."""
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    hash_counts = Counter(
        hash(data[i : i + length])
        for data in encoded_texts.values()
        for i in range(len(data) - length + 1)
    )
    result = {}
    for doc_id, data in encoded_texts.items():
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if hash_counts[hash(data[i : i + length])] > 1:
                removal_mask[i : i + length] = b"x" * length
        remaining = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        result[doc_id] = (
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            remaining,
        )
    return result


def tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_benchmark_overlap(
    texts: dict[int, str | None], items: list[tuple]
) -> dict[int, tuple[int, list[int], list]]:
    """Return the word count, matched positions and matched benchmark item ids for each document."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for i in range(max(len(words) - 9, 1)):
                ngram_index[tuple(words[i : i + 10])].add(item_id)
    lengths, result = set(map(len, ngram_index)), {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    matched_item_ids |= item_ids
        result[doc_id] = (
            len(words),
            sorted(matched_positions),
            sorted(matched_item_ids - {None}),
        )
    return result


def find_rule_based_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the PII spans matched by deterministic rules, ordered by start offset and then by rule order."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_terms = [
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(value)))
        ]
        return (
            12 <= len(luhn_terms) <= 19
            and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def max_dice_coefficient(words: list[str], template: list[str]) -> float:
    """Return the highest Dice coefficient over word bigrams between a template and any passage."""
    template_counts = Counter(pairwise(template))
    bigrams = list(pairwise(words))
    return max(
        2
        * (Counter(bigrams[start:end]) & template_counts).total()
        / (template_counts.total() + end - start)
        for start, end in combinations(range(len(bigrams) + 1), 2)
    )


def mix_targets(
    sizes: dict, weights: dict, budget_factor: float = 1.5, max_epochs: int = 2
) -> dict:
    """Allocate the budget by weight, capping sources and redistributing the excess until none exceeds its cap."""
    budget, capped = budget_factor * sum(sizes.values()), {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        remaining_budget = budget - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        over_cap = [
            source
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | shares
        capped |= {source: float(max_epochs * sizes[source]) for source in over_cap}
