"""DOM node features for the extractor, derived from each node's markup, subtree, siblings and ancestors."""

import numpy as np

from chatsieve.llm.dom import ATTRIBUTE_WORDS, TAG_KINDS, DomForest

_MAX_DISTANCE = 99


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return a feature matrix of shape (n_features, n_nodes)."""
    parent = forest.parent
    depth = forest.depth
    root = forest.roots[forest.page]
    lengths = np.fromiter(
        (len(piece.strip()) for piece in forest.pieces), float, len(forest.pieces)
    )
    piece_stats = lengths, lengths * forest.in_link, forest.n_tags_before
    chars, link_chars, tags = (
        forest.over_subtree(forest.own(values)) for values in piece_stats
    )
    non_link_chars = chars - link_chars
    n_children = forest.over_children(chars > 0)
    text_fraction = non_link_chars / (non_link_chars[root] + 1)
    link_density = link_chars / (chars + 1)

    # Character offset of each node within its page.
    start = np.full(len(parent), lengths.sum())
    np.minimum.at(start, forest.owner, np.cumsum(lengths) - lengths)
    start = forest.over_subtree(start, np.minimum)
    start = np.where(chars > 0, start - start[root], 0)

    # The headline is the page's longest h1. The article root is its nearest ancestor with additional text.
    headline_chars = forest.over_subtree(
        non_link_chars * forest.has("headline"), np.maximum
    )
    has_headline = (headline_chars > 0) & (headline_chars == headline_chars[root])
    headline_start = forest.over_subtree(
        np.where(has_headline & forest.has("headline"), start, 0), np.maximum
    )[root]
    contains_article = (
        has_headline
        & (non_link_chars > headline_chars)
        & ~forest.has("header", "says_header")
    )
    is_article_root = contains_article & (forest.over_children(contains_article) == 0)
    has_main = has_headline | (forest.over_subtree(forest.has("main")) > 0)

    leaf_chars = forest.over_children(non_link_chars * (n_children == 0))
    text_score = leaf_chars / (forest.over_subtree(leaf_chars, np.maximum)[root] + 1)
    is_boilerplate = forest.has(
        "furniture", "form", "control", "hidden", "says_furniture", "says_comment"
    )

    def get_ancestor_distance(mask: np.ndarray) -> np.ndarray:
        ancestor = forest.nearest(mask)
        return np.where(mask[ancestor], depth - depth[ancestor], _MAX_DISTANCE)

    def get_sibling_fraction(mask: np.ndarray) -> np.ndarray:
        return (forest.over_children(mask & (chars > 0)) / np.maximum(n_children, 1))[
            parent
        ]

    markup = [
        forest.has(name) for name in (*TAG_KINDS, *ATTRIBUTE_WORDS, "hidden", "text")
    ]
    subtree = [
        chars,
        text_fraction,
        link_density,
        chars / (tags + 1),
        n_children,
        text_score,
        has_headline,
        has_main,
    ]
    subtree += [
        forest.over_subtree(text_score, np.maximum),
        forest.over_subtree(forest.has("article", "says_content")),
    ]
    position = [
        depth,
        start / (chars[root] + 1),
        chars[root] - start - chars,
        np.sign(start - headline_start),
    ]
    siblings = [
        n_children[parent],
        non_link_chars / (non_link_chars[parent] + 1),
        link_density[parent],
        text_score[parent],
        text_fraction[parent],
        text_score[parent[parent]],
    ]
    siblings += [
        get_sibling_fraction(forest.has("paragraph")),
        get_sibling_fraction(is_boilerplate),
        (chars / (n_children + 1))[parent],
    ]
    ancestors = [
        is_boilerplate & ~has_main,
        forest.has("article"),
        forest.has("main"),
        forest.has("says_content"),
    ]
    ancestors += [
        forest.has("header", "says_header"),
        forest.has("list"),
        is_article_root,
        has_headline,
        text_score > 0.9,
    ]
    page = [headline_chars[root], forest.over_subtree(forest.has("article"))[root]]
    return np.array(
        [
            *markup,
            *subtree,
            *position,
            *siblings,
            *map(get_ancestor_distance, ancestors),
            *page,
        ],
        np.float32,
    )
