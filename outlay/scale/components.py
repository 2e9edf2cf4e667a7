"""Connected components by iterative graph contraction.

Each iteration merges every node into the minimum-rank node among itself and its neighbours, then
drops self-loops. Ranks are rehashed on each iteration, so a path shrinks by a constant factor and
the number of iterations is logarithmic in its length (Lacki, Mirrokni and
Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from outlay.scale.joins import Lookup, join_lookups
from outlay.scale.scratch import Stored, materialize


def _choose_representatives(edges: DataFrame, pass_no: int) -> Stored:
    endpoints = ("source", "target")
    pairs = array(
        *(
            struct(col(a).alias("node"), col(b).alias("near"))
            for a in endpoints
            for b in endpoints
        )
    )
    # Inputs are usually star graphs centred on their minimum node, which natural ordering contracts in one pass.
    rank = xxhash64("near", lit(pass_no)) if pass_no else col("near")
    return materialize(
        edges.select(inline(pairs))
        .groupBy("node")
        .agg(min_by("near", rank).alias("leader"))
    )


def _relabel_nodes(df: DataFrame, labels: Stored, *columns: str) -> DataFrame:
    """Replace each node in ``columns`` with its representative, leaving unmapped nodes unchanged."""
    lookups = (
        Lookup(
            labels.narrowed(labels.rows.toDF(name, f"{name}_leader")), [name], "left"
        )
        for name in columns
    )
    replacements = {name: coalesce(f"{name}_leader", name) for name in columns}
    return join_lookups(df, *lookups).withColumns(replacements).select(*df.columns)


def _contract_edges(edges: DataFrame, labels: Stored) -> Stored:
    relabelled_df = _relabel_nodes(edges, labels, "source", "target")
    return materialize(
        relabelled_df.filter(col("source") != col("target"))
        .select(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> Stored:
    """Return one (``node``, ``component``) row per node in an undirected (``source``, ``target``) edge list.

    Each component is identified by one of its nodes.
    """
    current_edges = materialize(edges.select("source", "target"))
    labels_by_pass = []
    while current_edges.row_count:
        labels_by_pass.append(
            _choose_representatives(current_edges.rows, pass_no=len(labels_by_pass))
        )
        previous_edges = current_edges
        current_edges = _contract_edges(current_edges.rows, labels_by_pass[-1])
        previous_edges.discard()
    # Each pass has fewer nodes than the last, so resolving labels in reverse joins the full node set only once.
    components = labels_by_pass.pop() if labels_by_pass else current_edges
    while labels_by_pass:
        components = materialize(
            _relabel_nodes(labels_by_pass.pop().rows, components, "leader")
        )
    return components.narrowed(components.rows.toDF("node", "component"))
