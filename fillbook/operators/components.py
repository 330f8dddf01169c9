"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.operators.joins import join_skewed, materialize_lookup
from fillbook.runtime import temporary_folder, write_and_count

# The first passes rank nodes by ID instead of hash, so a star centred on its lowest ID converges in one pass.
_PLAIN_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with a representative node of its ``component``.

    Each pass relabels every node with the lowest-hash node among itself and its neighbours, then
    drops self-loops. This removes a constant fraction of the nodes regardless of path length, so
    the number of passes is logarithmic and each runs on a smaller graph. ``edges`` is
    read twice.
    """
    label_mappings = []
    with temporary_folder(edges.sparkSession, "components") as folder:
        for seed in count():
            labels = _find_min_neighbours(edges, seed)
            label_mappings.append(labels)
            contracted = _relabel_nodes(
                _relabel_nodes(edges, "a", labels), "b", labels
            ).filter("a != b")
            distinct_edges = contracted.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
            edges, n_edges = write_and_count(distinct_edges, f"{folder}/{seed}")
            if not n_edges:
                break

    components = label_mappings.pop()
    while label_mappings:
        components = materialize_lookup(
            _relabel_nodes(label_mappings.pop(), "component", components)
        )
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    rank_template = "{}" if seed < _PLAIN_PASSES else f"xxhash64({seed}, {{}})"
    min_endpoint = (
        f"if({rank_template.format('a')} < {rank_template.format('b')}, a, b)"
    )
    return materialize_lookup(
        edges.selectExpr("explode(array(a, b)) AS node", f"{min_endpoint} AS low")
        .groupBy("node")
        .agg(F.expr(f"min_by(low, {rank_template.format('low')}) AS component"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their new labels. Unmatched nodes are already isolated and keep their ID."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS _name")
    joined = join_skewed(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_name", column)).select(*df.columns)
