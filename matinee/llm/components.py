"""Connected components of an edge list, using randomised contraction (Bögeholz, Brand and Todor 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.skew import join_lookup
from matinee.sources.scratch import materialize


def relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its ``label``. Nodes missing from ``labels`` are left unchanged."""
    joined = join_lookup(
        df,
        labels.select(F.col("node").alias(column), F.col("label").alias("new")),
        column,
        "left",
    )
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the ``a``-``b`` edges with a ``label``, the representative node of its component.

    Each iteration labels every node with the lowest-hashing node among itself and its neighbours, then
    merges nodes that share a label. This shrinks any graph by a constant factor on average, so even a long
    chain converges in a logarithmic number of iterations, and no adjacency list is ever collected.
    """
    edges = materialize(edges.select("a", "b"))
    label_history = []
    for iteration in count():
        min_endpoint_expr = (
            f"if(xxhash64(a, {iteration}) < xxhash64(b, {iteration}), a, b) AS lower"
        )
        endpoints = edges.selectExpr("explode(array(a, b)) AS node", min_endpoint_expr)
        labels = materialize(
            endpoints.groupBy("node").agg(
                F.expr(f"min_by(lower, xxhash64(lower, {iteration})) AS label")
            )
        )
        label_history.append(labels)
        edges = materialize(
            relabel(relabel(edges, labels, "a"), labels, "b")
            .filter("a != b")
            .distinct()
        )
        if edges.isEmpty():
            break
    labels = label_history.pop()
    while label_history:
        labels = materialize(relabel(label_history.pop(), labels, "label"))
    return labels.select("node", "label")
