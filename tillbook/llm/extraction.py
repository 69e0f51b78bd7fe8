"""Main text extraction from web pages using shallow text features (after Kohlschütter et al., 2010).

Each page is split into a flat list of blocks. A decision tree classifies each block as content or boilerplate
from its word count and link density, those of its neighbours, and a few markup features. The tree is trained
on a small set of labelled pages; the built-in training set is `data/labelled_pages.html`.
"""

import re
from collections.abc import Iterable
from importlib import resources

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from tillbook.llm.decision_tree import Split, predict, build_tree
from tillbook.llm.html_blocks import FEATURES, extract_block_features
from tillbook.llm.tasks import map_texts

MAX_LABELLED_PAGES = 1000
TREE_DEPTH = 6
MIN_IMPURITY_DECREASE = 1.0

# Prefix that marks each main text block in the built-in pages.
MAIN_TEXT_MARKER = "¶"


def extract_text(pages: DataFrame, tree: Split | bool | None = None) -> DataFrame:
    """Extract the main text from each page's full HTML, returning `page_id`, `url`, `text` and `n_chars` per row.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    One `<br>` becomes a space and two end a block. Null or empty HTML and pages without main text produce an
    empty string. Duplicate rows get identical results, other columns are ignored, and empty input returns no rows.
    """
    tree = train_tree(load_builtin_pages()) if tree is None else tree
    html_df = pages.select("page_id", "url", "html")
    text_df = map_texts(
        html_df,
        "html",
        lambda page: (extract_main_text(page.decode(errors="replace"), tree),),
        "text string",
    )
    return text_df.withColumn("n_chars", length("text").cast("long"))


def extract_main_text(html: str, tree: Split | bool) -> str:
    """Return the blocks of one page that the tree classifies as content, joined with newlines."""
    return "\n".join(
        text
        for text, features in extract_block_features(html)
        if predict(tree, features)
    )


def fit_tree(
    labelled_pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES
) -> Split | bool:
    """Train a custom tree on up to `max_pages` rows of `html` and its main `text`, sampled by hash."""
    pages = labelled_pages.select("html", "text").dropna()
    return train_tree(pages.orderBy(xxhash64("html", "text")).take(max_pages))


def train_tree(pages: Iterable[tuple[str, str]]) -> Split | bool:
    """Train a tree on (HTML, main text) pairs. A block is labelled as content if it matches a line of the main text."""
    samples, labels = [], []
    for html, text in pages:
        content_lines = set(text.split("\n"))
        for block, features in extract_block_features(html):
            samples.append(features)
            labels.append(block in content_lines)
    feature_matrix = np.array(samples, float).reshape(-1, len(FEATURES))
    return build_tree(
        feature_matrix, np.array(labels, bool), TREE_DEPTH, MIN_IMPURITY_DECREASE
    )


def load_builtin_pages() -> list[tuple[str, str]]:
    """Load the bundled hand-labelled pages as (HTML, main text) pairs."""
    labelled_html = (
        resources.files("tillbook.llm")
        .joinpath("data/labelled_pages.html")
        .read_text("utf-8")
    )
    pages = []
    for page in re.split(r"<!-- page: .* -->", labelled_html)[1:]:
        content_blocks = [
            text[1:]
            for text, _ in extract_block_features(page)
            if text.startswith(MAIN_TEXT_MARKER)
        ]
        pages.append((page.replace(MAIN_TEXT_MARKER, ""), "\n".join(content_blocks)))
    return pages
