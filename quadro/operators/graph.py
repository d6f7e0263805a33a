"""Iterative graph operators expressed as DataFrame joins.

Both run a loop of joins and aggregations on the executors; the driver only
reads one number per round (how many labels changed) to decide whether to
stop. Each round's result is checkpointed to the shared checkpoint folder so
the plan does not grow with the number of rounds and a lost executor only
recomputes the last round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def id_key_components(ids: DataFrame, links: DataFrame, id_col: str, key_col: str, max_rounds: int | None = None) -> DataFrame:
    """Connected components of a bipartite graph of ids and keys.

    `ids` holds every id (one column `id_col`); `links` holds distinct
    (id_col, key_col) pairs. Labels start as the id itself and each round
    moves the smallest label id -> key -> id, until no label changes. The
    result has one row per id: id_col, person_id (smallest id of its
    component), n_ids and n_cpfs (distinct ids and keys in the component).
    Labels only ever fall, so the loop ends; `max_rounds` is for callers that
    want an error instead of a long run.
    """
    # Both inputs are read in every round: materialise them once.
    links = _cut(links.select(id_col, key_col))
    label = _cut(ids.select(id_col, F.col(id_col).alias("label")))
    for done in count(1):
        key_label = links.join(label, id_col).groupBy(key_col).agg(F.min("label").alias("label"))
        offered = links.join(key_label, key_col).groupBy(id_col).agg(F.min("label").alias("offer"))
        hooked = label.join(offered, id_col, "left").select(
            id_col,
            "label",
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("new"),
        )
        # Shortcut: an id also takes the label of its label (labels are ids),
        # so long chains collapse in a logarithmic number of rounds.
        via = hooked.select(F.col(id_col).alias("_via"), F.col("new").alias("_via_label"))
        new = (
            hooked.join(via, hooked["new"] == via["_via"], "left")
            .select(
                id_col,
                F.least(F.col("new"), F.coalesce(F.col("_via_label"), F.col("new"))).alias("new"),
                "label",
            )
            .select(id_col, F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("_moved"))
        )
        new = _cut(new)
        moved = new.filter(F.col("_moved")).count()
        label = new.drop("_moved")
        if moved == 0:
            break
        if done == max_rounds:
            raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    sizes = label.groupBy("label").agg(F.count(F.lit(1)).alias("n_ids"))
    keys = links.join(label, id_col).groupBy("label").agg(F.count_distinct(key_col).alias("n_cpfs"))
    return (
        label.join(sizes, "label")
        .join(keys, "label", "left")
        .select(
            id_col,
            F.col("label").alias("person_id"),
            F.col("n_ids").cast("bigint"),
            F.coalesce(F.col("n_cpfs"), F.lit(0)).cast("bigint").alias("n_cpfs"),
        )
    )


def reachable(links: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """All pairs (node, ancestor) that parent links lead to, cycles included,
    where a node is its own ancestor. Each round doubles the length of the
    walks covered; the loop ends when no pair is new."""
    pairs = _cut(links.select(F.col(node_col).alias("node"), F.col(parent_col).alias("ancestor")).distinct())
    known = pairs.count()
    while known:
        further = pairs.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("next"))
        pairs = _cut(pairs.union(pairs.join(further, "ancestor").select("node", "next")).distinct())
        before, known = known, pairs.count()
        if known == before:
            break
    return pairs


def ancestor_paths(
    nodes: DataFrame, node_col: str, parent_col: str, label_col: str, sep: str = " > "
) -> DataFrame:
    """Root, depth, path and ancestor list of every node of a forest given
    by parent links, by pointer doubling: round r joins each node with the
    state of the ancestor 2^r steps up, so a chain of depth d settles in
    about log2(d) rounds.

    A parent code absent from `nodes` makes its child a root. Nodes on a
    cycle, or below one, never reach a root and get null root, depth and
    path. Output: node_col, root, depth, path, ancestors (codes from the
    root down to the node's parent).
    """
    n = nodes.select(F.col(node_col).alias("node"), F.col(parent_col).alias("parent"), F.col(label_col).alias("lbl"))
    known = n.select(F.col("node").alias("parent"), F.lit(True).alias("_known"))
    n = n.join(known, "parent", "left").withColumn(
        "parent", F.when(F.col("_known"), F.col("parent"))
    ).drop("_known")
    # State per node: anc (an ancestor 2^r steps up, or the root once done),
    # steps (edges from anc down to the node), codes (ancestor codes from anc
    # down to the node's parent) and labels (labels strictly below anc down
    # to the node; the root's own label once done).
    state = n.select(
        "node",
        F.when(F.col("parent").isNull(), F.col("node")).otherwise(F.col("parent")).alias("anc"),
        F.col("parent").isNull().alias("done"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("steps"),
        F.when(F.col("parent").isNull(), F.array().cast("array<bigint>")).otherwise(
            F.array(F.col("parent"))
        ).alias("codes"),
        F.array("lbl").alias("labels"),
    )
    total = n.count()
    state = _cut(state)
    rounds = 0
    while True:
        pending = state.filter(~F.col("done")).count()
        if pending == 0 or (1 << rounds) > total + 1:
            break
        up = state.select(
            F.col("node").alias("anc"),
            F.col("anc").alias("anc2"),
            F.col("done").alias("done2"),
            F.col("steps").alias("steps2"),
            F.col("codes").alias("codes2"),
            F.col("labels").alias("labels2"),
        )
        j = state.join(up, "anc", "left")
        advance = ~F.col("done")
        # The ancestor's chain goes in front of ours: its codes end at its
        # parent and ours start at it; its labels end with its own label.
        state = j.select(
            "node",
            F.when(advance, F.col("anc2")).otherwise(F.col("anc")).alias("anc"),
            F.when(advance, F.col("done2")).otherwise(F.col("done")).alias("done"),
            F.when(advance, F.col("steps") + F.col("steps2")).otherwise(F.col("steps")).alias("steps"),
            F.when(advance, F.concat(F.col("codes2"), F.col("codes"))).otherwise(F.col("codes")).alias("codes"),
            F.when(advance, F.concat(F.col("labels2"), F.col("labels"))).otherwise(F.col("labels")).alias("labels"),
        )
        state = _cut(state)
        rounds += 1
    return state.select(
        F.col("node").alias(node_col),
        F.when(F.col("done"), F.col("anc")).alias("root"),
        F.when(F.col("done"), F.col("steps")).cast("int").alias("depth"),
        F.when(F.col("done"), F.array_join(F.col("labels"), sep)).alias("path"),
        F.when(F.col("done"), F.col("codes")).alias("ancestors"),
    )
