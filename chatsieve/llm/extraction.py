"""Main content extraction: score DOM nodes with boosted trees and keep the highest-scoring consistent set."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode_outer, xxhash64

from chatsieve.llm.batches import map_text_column
from chatsieve.llm.boosted_trees import BoostedTrees
from chatsieve.llm.dom import DomForest
from chatsieve.llm.node_features import compute_node_features


def select_content_nodes(forest: DomForest, logits: np.ndarray) -> np.ndarray:
    """Return a mask for the most likely set of main content nodes, given per-node log-odds.

    Selecting a node requires selecting its parent and at least one of its children with text, if any. A bottom-up
    pass computes the best score for each subtree, and a top-down pass recovers the selection.
    """
    has_text = forest.over_subtree(forest.own(np.ones(len(forest.pieces)))) > 0
    scores = np.where(has_text, logits, -np.inf)
    best_child_score = np.full(len(logits), -np.inf)
    for level in reversed(forest.levels):
        np.add.at(scores, forest.parent[level], np.maximum(scores[level], 0))
        np.maximum.at(best_child_score, forest.parent[level], scores[level])
        parents = np.unique(forest.parent[level])
        scores[parents] += np.minimum(best_child_score[parents], 0)
    selected = scores > 0
    for level in forest.levels:
        parents = forest.parent[level]
        selected[level] = selected[parents] & (
            selected[level] | (scores[level] == best_child_score[parents])
        )
    return selected


def _extract_labelled_nodes(pages: list[bytes]) -> pa.Array:
    """Return each page's training rows, one per node with text: its features, then a label for containing main text."""
    forest = DomForest(pages)
    n_pieces = forest.own(np.ones(len(forest.pieces)))
    rows = np.vstack(
        [
            compute_node_features(forest),
            forest.over_subtree(n_pieces * forest.annotated_as_main) > 0,
        ]
    ).T.copy()
    has_text = forest.over_subtree(n_pieces) > 0
    rows_by_page = [
        list(rows[has_text & (forest.page == page)]) for page in range(len(pages))
    ]
    return pa.array(rows_by_page, pa.list_(pa.list_(pa.float32())))


class ContentExtractor:
    """Main content extractor trained on an `html` column annotated with `data-extract="keep"` or `"drop"`.

    The innermost annotation takes precedence. Executors convert pages to labelled nodes, and the trees are fitted
    on a hash-based sample of at most `max_nodes` nodes.
    """

    def __init__(
        self,
        annotated_pages: DataFrame,
        *,
        max_nodes: int = 100_000,
        n_trees: int = 80,
        depth: int = 6,
        learning_rate: float = 0.4,
    ):
        nodes = annotated_pages.select(
            explode_outer(
                map_text_column(_extract_labelled_nodes, "ARRAY<ARRAY<FLOAT>>", "html")
            )
        )
        (sample,) = (
            nodes.toDF("node")
            .dropna()
            .orderBy(xxhash64("node"))
            .limit(max_nodes)
            .toArrow()
            .columns
        )
        if not len(sample):
            raise ValueError("the annotated pages hold no text to learn from")
        *features, labels = (
            np.asarray(pc.list_flatten(sample)).reshape(len(sample), -1).T
        )
        self.trees = BoostedTrees(
            np.array(features), labels, n_trees, depth, learning_rate
        )

    def extract(self, pages: list[bytes]) -> pa.Array:
        forest = DomForest(pages)
        pieces_by_page = [[] for _ in pages]
        selected = select_content_nodes(
            forest, self.trees.logits(compute_node_features(forest))
        )[forest.owner]
        for piece, page, is_selected in zip(
            forest.pieces, forest.page[forest.owner].tolist(), selected, strict=True
        ):
            pieces_by_page[page].append(piece if is_selected else " ")
        return pa.array(
            [" ".join("".join(pieces).split()) for pieces in pieces_by_page],
            pa.string(),
        )

    def main_text(self, html: Column | str = "html") -> Column:
        """Return each page's main text in document order, with HTML entities decoded and whitespace collapsed.

        Null, empty and boilerplate-only pages yield an empty string. Unclosed elements are closed at the end of the
        page, and scripts, styles and HTML comments are ignored. This is a column expression, so it needs no shuffle
        and does not affect other columns or duplicate rows.
        """
        return map_text_column(self.extract, "STRING", html)
