"""Connected components of a document graph."""

from pyspark.sql import DataFrame

from skytally.functions import named
from skytally.operators.joins import SaltingPlan
from skytally.session import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row.

    Each edge connects node `high` to a smaller node `low`. Each iteration hooks nodes onto their
    smallest neighbour, flattens the trees by pointer jumping, and contracts the graph to the edges
    between trees. Two iterations at least halve the non-isolated nodes, regardless of diameter.
    """
    edges = materialize(edges)
    forests = []
    while not edges.isEmpty():
        parents = edges.groupBy(*named(node="high")).agg(*named(root="min(low)"))
        forests.append(_compress_paths(materialize(parents)))
        edges = materialize(_contract_edges(edges, forests[-1]))
    roots = (
        forests.pop() if forests else edges.selectExpr("high AS node", "low AS root")
    )
    for forest in reversed(forests):
        roots = materialize(_jump_pointers(forest, roots).drop("moved").union(roots))
    return roots


def _compress_paths(forest: DataFrame) -> DataFrame:
    while True:
        updated = materialize(_jump_pointers(forest, forest))
        if updated.filter("moved").isEmpty():
            return forest
        forest = updated.drop("moved")


def _jump_pointers(forest: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each `root` in `forest` with its root in `parents`, flagging updates as `moved`."""
    next_roots = parents.selectExpr("node AS root", "root AS next")
    return (
        SaltingPlan.of(forest, "root")
        .join(forest, next_roots, "node", "left")
        .selectExpr("node", "nvl(next, root) AS root", "next IS NOT NULL AS moved")
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace edge endpoints with their roots, dropping self-loops and duplicate edges."""
    edges_with_roots = edges
    for endpoint in ("high", "low"):
        endpoint_roots = roots.selectExpr(
            f"node AS {endpoint}", f"root AS {endpoint}_root"
        )
        edges_with_roots = SaltingPlan.of(edges, endpoint).join(
            edges_with_roots, endpoint_roots, "high, low", "left"
        )
    return (
        edges_with_roots.selectExpr(
            "nvl(high_root, high) AS one", "nvl(low_root, low) AS other"
        )
        .filter("one != other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
        .distinct()
    )
