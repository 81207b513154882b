"""Distributed connected components for graphs of any size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod, xxhash64

from lapsewise.llm.frames import estimate_partition_count
from lapsewise.llm.shipping import ship_package
from lapsewise.operators.joins import skew_join
from lapsewise.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each edge in ``links`` connects a ``node`` to a smaller ``root``. Each iteration contracts
    bounded partitions of the edges into stars, then points every edge at its root's root (pointer
    jumping), which halves path lengths. Edges are partitioned by their larger endpoint, so the
    root of a huge component does not cause skew.
    """
    ship_package()
    while True:
        links = materialize(links)
        n_partitions = estimate_partition_count(links, lit(1), links_per_task)
        partitioned = links.withColumn(
            "share", pmod(xxhash64("node"), lit(n_partitions))
        )
        stars = materialize(
            partitioned.groupBy("share").applyInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if n_partitions == 1:
            return stars
        parents = stars.groupBy("node").agg(
            F.min("root").alias("next"), count("*").alias("n")
        )
        parents = materialize(parents.withColumnRenamed("node", "root"))
        joined = skew_join(stars, parents, ["root"], "left")
        if (
            parents.where("n > 1").isEmpty()
            and joined.where("next IS NOT NULL").isEmpty()
        ):
            return stars
        links = joined.select("node", coalesce("next", "root").alias("root"))


def _contract_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    is_child = root != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "root": nodes[root[is_child]]})
