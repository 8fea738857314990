"""Connected components of a graph whose edges join nodes that are close in time."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytally.session import materialize

_BLOCKS_MERGED_PER_PASS = 256


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every `node` that has an edge to its `root`, the lowest node in its component.

    Each edge has `source` and `target` nodes and their non-negative `source_block` and
    `target_block`. The edges within one block must fit in a single task's memory.

    Each pass contracts the components inside every block, then merges adjacent blocks. Only
    cross-block edges carry over, deduplicated per pair of components. The number of passes is
    logarithmic in the range of blocks, regardless of the graph's diameter.
    """
    root_mappings = []
    while True:
        roots = materialize(
            _roots_within_blocks(edges.filter("source_block = target_block"))
        )
        root_mappings.append(roots)
        cross_block_edges = edges.filter("source_block != target_block")
        edges = materialize(
            relabel(relabel(cross_block_edges, "source", roots), "target", roots)
            .selectExpr(
                "source",
                "target",
                f"source_block DIV {_BLOCKS_MERGED_PER_PASS} AS source_block",
                f"target_block DIV {_BLOCKS_MERGED_PER_PASS} AS target_block",
            )
            .distinct()
        )
        if edges.isEmpty():
            return reduce(_compose_root_mappings, reversed(root_mappings))


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root. Nodes missing from `roots` are unchanged."""
    lookup = roots.selectExpr(f"node AS {column}", "root AS found_root")
    return df.join(lookup, column, "left").selectExpr(
        f"* EXCEPT ({column}, found_root)", f"nvl(found_root, {column}) AS {column}"
    )


def _compose_root_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose the node-to-root mappings of two successive contractions."""
    return relabel(earlier, "root", later).unionByName(
        later.join(earlier, "node", "left_anti")
    )


def _roots_within_blocks(edges: DataFrame) -> DataFrame:
    def union_find(block: pa.Table) -> pa.Table:
        endpoints = np.stack([block["source"].to_numpy(), block["target"].to_numpy()])
        nodes, indexes = np.unique(endpoints, return_inverse=True)
        parent = np.arange(len(nodes))
        pending_edges = indexes.reshape(2, -1)
        while pending_edges.size:
            np.minimum.at(parent, pending_edges.max(axis=0), pending_edges.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            pending_edges = parent[pending_edges]
            pending_edges = pending_edges[:, pending_edges[0] != pending_edges[1]]
        return pa.table({"node": nodes, "root": nodes[parent]})

    return edges.groupBy("source_block").applyInArrow(
        union_find, "node BIGINT, root BIGINT"
    )
