"""Extract the main text from web pages.

Each page is flattened into text blocks. A decision tree classifies each block as content or
boilerplate using its markup, its word count and link density, and those of its two neighbours.
Extraction runs in a single pass without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmill.functions.schemas import require_columns
from basketmill.llm import batches
from basketmill.llm.documents import clean_text
from basketmill.llm.html_blocks import (
    FEATURES,
    MARKUP_FLAG_INDICES,
    Block,
    block_features,
    parse_text_blocks,
)
from basketmill.llm.page_layouts import labelled_pages
from basketmill.llm.tree import Tree, fit_tree
from basketmill.plans.partitioning import repartition_if_small
from basketmill.plans.sizing import create_local_df

LABEL = "is_main"
MAX_EXAMPLES = 100_000


def labelled_blocks(
    spark: SparkSession, pages: Iterable[tuple[Sequence[Block], Sequence[bool]]]
) -> DataFrame:
    """Build a ``(*FEATURES, is_main)`` DataFrame from the blocks of hand-labelled pages."""
    rows = [
        (*features, label)
        for blocks, labels in pages
        for features, label in zip(block_features(blocks).tolist(), labels, strict=True)
    ]
    columns = [*(f"{name} double" for name in FEATURES), f"{LABEL} boolean"]
    return create_local_df(spark, rows, ", ".join(columns))


def train_block_tree(
    blocks: DataFrame,
    max_depth: int = 10,
    min_leaf: int = 2,
    max_examples: int = MAX_EXAMPLES,
) -> Tree:
    """Fit a tree on at most ``max_examples`` rows of ``labelled_blocks``, skipping rows with nulls.

    The tree splits on markup flags first, then learns word count and link density thresholds for
    each branch. With no training rows, it classifies every block as boilerplate.
    """
    require_columns(blocks, [*FEATURES, LABEL], "a table of labelled blocks")
    valid_df = blocks.select(*FEATURES, F.col(LABEL).cast("boolean")).dropna()
    sample = valid_df.orderBy(F.xxhash64(*FEATURES)).limit(max_examples).toArrow()
    features = np.column_stack(
        [sample[name].to_numpy().astype(float) for name in FEATURES]
    )
    labels = sample[LABEL].to_numpy().astype(bool)
    return fit_tree(features, labels, max_depth, min_leaf, MARKUP_FLAG_INDICES)


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Return ``(page_id, url, text, n_blocks, n_kept)`` for each ``(page_id, url, html)`` row.

    ``text`` holds the content blocks in page order, one per line. It is empty if there are none,
    e.g. for null HTML. Null IDs and URLs are preserved. The default tree is trained on
    ``page_layouts``.
    """
    require_columns(pages, ["page_id", "url", "html"], "a page table")
    tree = tree or train_block_tree(
        labelled_blocks(pages.sparkSession, labelled_pages())
    )
    cleaned_df = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), clean_text("html")
    )
    return repartition_if_small(cleaned_df).mapInArrow(
        partial(_extract_batches, tree=tree),
        "page_id bigint, url string, text string, n_blocks bigint, n_kept bigint",
    )


def _extract_batches(
    rows: Iterable[pa.RecordBatch], tree: Tree
) -> Iterator[pa.RecordBatch]:
    for batch in batches.split_batches(rows, "html"):
        pages = [parse_text_blocks(html) for html in batch["html"].to_pylist()]
        predictions = iter(
            tree.predict(np.concatenate([block_features(page) for page in pages]))
        )
        content_by_page = [
            [block.text for block in page if next(predictions)] for page in pages
        ]
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": ["\n".join(lines) for lines in content_by_page],
                "n_blocks": [len(page) for page in pages],
                "n_kept": [len(lines) for lines in content_by_page],
            }
        )
