"""Main-text extraction from web pages, using a graphical model over the DOM tree.

Each node is classified as boilerplate, content or mixed. Message passing over the tree scores each
block in the context of the whole page, so a short line in an article is kept and a long comment is dropped.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.dom_features import PageFeatures, extract_features
from skytally.llm.tree_model import TreeModel
from skytally.llm.workers import slice_by_bytes, prepare_workers

BOILERPLATE, CONTENT, MIXED = _STATES = range(3)

_PARSE_BATCH_BYTES = 2**20
_TRAINING_TREE_SCHEMA = (
    "draw BIGINT, parents ARRAY<INT>, features ARRAY<ARRAY<STRING>>, states ARRAY<INT>"
)


def train(labelled_pages: DataFrame, max_pages: int = 1000) -> TreeModel:
    """Train a model on pages with `html` and the expected `main_text` (one line per block).

    Samples up to `max_pages` pages by taking those with the lowest hashes. Pages are parsed on the
    executors, and only their trees are collected. Rows with a null in either column are ignored.
    """
    prepare_workers(labelled_pages.sparkSession)
    sampled = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .withColumn("draw", F.xxhash64("html", "main_text"))
        .orderBy("draw")
        .limit(max_pages)
        .repartition(labelled_pages.sparkSession.sparkContext.defaultParallelism)
    )
    rows = (
        sampled.mapInArrow(_build_training_trees, _TRAINING_TREE_SCHEMA)
        .toArrow()
        .sort_by("draw")
        .to_pylist()
    )
    trees = [PageFeatures(row["parents"], row["features"]) for row in rows]
    return TreeModel.fit(trees, [row["states"] for row in rows], len(_STATES))


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Return `page_id`, `url` and the extracted main `text` for each page.

    A block is kept if its marginal probability of being content exceeds `threshold`. Character
    references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    with newlines; `<br>` also ends a block. Scripts, styles, controls and hidden elements are ignored.

    The `html` is parsed in full, with no length or depth limit. The text is empty if the page is null
    or has no content, or if the model was trained without any content. Rows are processed
    independently, so duplicate rows and null ids or URLs pass through.
    """
    prepare_workers(pages.sparkSession)

    def join_content_blocks(tree: PageFeatures, marginals: np.ndarray) -> str:
        return "\n".join(
            filter(None, compress(tree.texts, marginals[:, CONTENT] > threshold))
        )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in slice_by_bytes(batch, "html", _PARSE_BATCH_BYTES):
                trees = [
                    extract_features(html or "")
                    for html in sub_batch["html"].to_pylist()
                ]
                texts = map(join_content_blocks, trees, model.marginals(trees))
                yield sub_batch.drop_columns("html").append_column(
                    "text", pa.array(texts, pa.string())
                )

    input_df = pages.selectExpr(
        "bigint(page_id) page_id", "string(url) url", "string(html) html"
    )
    return input_df.mapInArrow(
        extract_partition, "page_id BIGINT, url STRING, text STRING"
    )


def _build_training_trees(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    int_list_type = pa.list_(pa.int32())
    for batch in batches:
        trees = [extract_features(html) for html in batch["html"].to_pylist()]
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "parents": pa.array([tree.parents for tree in trees], int_list_type),
                "features": pa.array(
                    [t.features for t in trees], pa.list_(pa.list_(pa.string()))
                ),
                "states": pa.array(
                    map(_label_nodes, trees, batch["main_text"].to_pylist()),
                    int_list_type,
                ),
            }
        )


def _label_nodes(tree: PageFeatures, main_text: str) -> list[int]:
    """Label blocks that match a line of `main_text` as content, then propagate labels to ancestors."""
    content_lines = {" ".join(line.split()) for line in main_text.split("\n")}
    states = [
        (CONTENT if text in content_lines else BOILERPLATE) if text else None
        for text in tree.texts
    ]
    for node in range(len(states) - 1, 0, -1):
        parent = tree.parents[node]
        states[parent] = (
            states[node] if states[parent] in (None, states[node]) else MIXED
        )
    return states
