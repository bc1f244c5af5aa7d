"""Near-duplicate vectors by navigable small-world graphs."""

from __future__ import annotations

import math
from heapq import heappop, heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from wardcast.llm.common import stored
from wardcast.llm.components import connected_components


class Graph:
    """A hierarchical navigable small-world graph over the rows of a matrix of unit vectors.

    A node's neighbours are kept in one list per layer. Levels come from the node's number, so
    the same vectors in the same order always give the same graph.
    """

    def __init__(self, vectors: np.ndarray, neighbours: int = 12, beam: int = 40) -> None:
        self.vectors, self.m = vectors, neighbours
        self.layers: list[dict[int, list[int]]] = []
        self.entry = 0
        levels = (-np.log(1 - np.random.default_rng(3).random(len(vectors))) / math.log(neighbours)).astype(int)
        for node, level in enumerate(levels.tolist()):
            self._insert(node, level, beam)

    @classmethod
    def of(cls, vectors: np.ndarray, near: list[list[list[int]]]) -> Graph:
        """The graph whose `links` were kept beside its vectors."""
        graph = cls.__new__(cls)
        graph.vectors = vectors
        graph.layers = [{n: at[layer] for n, at in enumerate(near) if len(at) > layer} for layer in range(max(map(len, near)))]
        graph.entry = min(graph.layers[-1])
        return graph

    def links(self) -> list[list[list[int]]]:
        """Every node's neighbours in each layer that it is in."""
        return [[layer[node] for layer in self.layers if node in layer] for node in range(len(self.vectors))]

    def _descend(self, vector: np.ndarray, above: int) -> int:
        """The node nearest to a vector that greedy steps reach in the layers over `above`."""
        node = self.entry
        for layer in range(len(self.layers) - 1, above, -1):
            node = self._search(vector, node, 1, layer)[0][1]
        return node

    def _search(self, vector: np.ndarray, start: int, beam: int, layer: int = 0, least: float = 2.0) -> list[tuple[float, int]]:
        """The nearest nodes that a beam of the given width finds, as (cosine, node), best first.

        Nodes with a cosine of `least` or more do not count towards the width: the beam widens by them.
        """
        links, vectors = self.layers[layer], self.vectors
        near = float(vectors[start] @ vector)
        seen, ahead, best = {start}, [(-near, start)], [(near, start)]
        while ahead:
            cosine, node = heappop(ahead)
            if -cosine < best[0][0] and len(best) == beam:
                break
            new = [n for n in links[node] if n not in seen]
            if not new:
                continue
            seen.update(new)
            for c, n in zip((vectors[new] @ vector).tolist(), new, strict=True):
                if c >= least or len(best) < beam:
                    beam += c >= least
                    heappush(best, (c, n))
                elif c > best[0][0]:
                    heapreplace(best, (c, n))
                else:
                    continue
                heappush(ahead, (-c, n))
        return sorted(best, reverse=True)

    def _spread(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """Neighbours in different directions: each closer to the node than to those chosen before."""
        nodes = [n for _, n in near]
        between = self.vectors[nodes] @ self.vectors[nodes].T
        chosen: list[int] = []
        for i, (cosine, _) in enumerate(near):
            if len(chosen) == most:
                break
            if not chosen or between[i, chosen].max() < cosine:
                chosen.append(i)
        rest = [i for i in range(len(near)) if i not in set(chosen)]
        return [nodes[i] for i in chosen + rest[: max(0, most // 2 - len(chosen))]]

    def _insert(self, node: int, level: int, beam: int) -> None:
        vector = self.vectors[node]
        if self.layers:
            at = self._descend(vector, level)
            for layer in range(min(level, len(self.layers) - 1), -1, -1):
                near = self._search(vector, at, beam, layer)
                at, links, most = near[0][1], self.layers[layer], self.m * (2 if layer == 0 else 1)
                links[node] = self._spread(near, self.m)
                for other in links[node]:
                    links[other].append(node)
                    if len(links[other]) > most + self.m // 2:
                        cosines = self.vectors[links[other]] @ self.vectors[other]
                        links[other] = self._spread(sorted(zip(cosines.tolist(), links[other], strict=True), reverse=True), most)
        if level >= len(self.layers):
            self.layers += [{node: []} for _ in range(level + 1 - len(self.layers))]
            self.entry = node

    def near(self, vector: np.ndarray, least: float, beam: int) -> list[tuple[float, int]]:
        """The nearest nodes found, as (cosine, node): all with at least the given cosine, and up to `beam` others."""
        return self._search(vector, self._descend(vector, 0), beam, least=least)

    def within(self, vector: np.ndarray, least: float, beam: int) -> list[int]:
        """The nodes found with at least the given cosine."""
        return [n for c, n in self.near(vector, least, beam) if c >= least]


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def made_up_neighbours(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector another one at exactly the given cosine, in a random direction."""
    if vectors.shape[1] == 1:
        return vectors
    away = np.random.default_rng(7).normal(size=vectors.shape)
    away -= (away * vectors).sum(axis=1, keepdims=True) * vectors
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * away


def search(graph: Graph, queries: np.ndarray, least: float, recall: float = 0.98, audited: int = 256, own: bool = False) -> list[np.ndarray]:
    """For each query vector, the nodes of a graph with at least the given cosine.

    Two audits set the beam. Up to `audited` queries are also compared with every vector of the
    graph, and as many nodes get a made-up neighbour whose cosine is just over `least`, the hardest link there
    is. The beam is doubled until it finds at least the share `recall` of both kinds of links; then it
    serves all queries. If no beam narrower than the graph does, every query is compared with every
    vector. `own` says that the queries are the graph's vectors in the same order: a query's match
    with itself is then no evidence.
    """
    sample = np.linspace(0, len(queries) - 1, min(audited, len(queries))).astype(int)
    links = queries[sample] @ graph.vectors.T >= least
    if own:
        links[np.arange(len(sample)), sample] = False
    nodes = np.linspace(0, len(graph.vectors) - 1, min(audited, len(graph.vectors))).astype(int)
    beside = made_up_neighbours(graph.vectors[nodes], least + (1 - least) / 64)

    def enough(beam: int) -> bool:
        hits = sum(node in graph.within(q, least, beam) for node, q in zip(nodes.tolist(), beside, strict=True))
        linked = sum(row[graph.within(queries[i], least, beam)].sum() for i, row in zip(sample, links, strict=True))
        return hits >= recall * len(nodes) and linked >= recall * links.sum()

    beam = 16
    while not enough(beam):
        beam *= 2
        if beam >= len(graph.vectors):
            return [np.flatnonzero(graph.vectors @ q >= least) for q in queries]
    return [np.array(graph.within(q, least, beam), dtype=np.int32) for q in queries]


def tally(x: np.ndarray, y: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What links between the nodes x and y say of every node.

    Returns the number of rows that the node's neighbours stand for, and the smallest node that links reach.
    """
    n = len(copies)
    beside = np.bincount(x, copies[y], n) + np.bincount(y, copies[x], n)
    root = np.arange(n)
    while (apart := root[x] != root[y]).any():
        x, y = x[apart], y[apart]
        least = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], least)
        np.minimum.at(new, root[y], least)
        while (new[new] != new).any():
            new = new[new]
        root = new
    return beside.astype(np.int64), root


def near_vectors(table: DataFrame, least: float = 0.93, shard: int = 8192) -> DataFrame:
    """Link vectors of equal label whose cosine is at least `least`, and name their groups.

    `table` needs vec_id, embedding and label; other columns are ignored. Returns one row per
    row: vec_id, n_links (other rows linked directly), component_id (smallest vec_id that links
    reach), kept (vec_id = component_id).

    Equal vectors of a label are one node with a count, so copies never form pairs. The nodes of
    a label are dealt into shards of about `shard` vectors. Each shard's graph is built once, and
    every vector is looked up in every shard of its label. A pair of shards passes on, for each node, how
    many rows it is linked to and one node that its links reach, not the links. Cosines are in double precision.

    Vectors that are null, zero or empty, or have null or infinite components, link with
    nothing, and so do rows without a label or vec_id. Vectors of different lengths never link.
    Rows that share a vec_id are judged each by its own vector.
    """
    vector = F.col("embedding")
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(vector) > 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0),
        F.lit(False),
    )
    rows = table.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    nodes = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    nodes = stored(nodes.select("*", F.size("embedding").alias("length"), F.monotonically_increasing_id().alias("node")), "vectors")
    shards = nodes.groupBy("label", "length").agg(F.ceil(F.count("*") / shard).cast("int").alias("shards"))
    dealt = nodes.join(shards, ["label", "length"]).withColumn("shard", F.pmod(F.xxhash64("embedding"), "shards").cast("int"))

    def build(members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values(["first", "node"], ignore_index=True)
        return members.assign(place=members.index, near=Graph(_unit(members["embedding"])).links())

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dealt.schema)
    built = dealt.groupBy("label", "length", "shard").applyInPandas(build, f"{kinds}, place int, near array<array<int>>")
    built = stored(built, "vector-graphs")
    # Each pair of shards meets once, in a group of its own; the second one is the graph.
    shared = ["label", "length", "place", "node", "copies", "embedding"]
    asking = built.select(*shared, F.col("shard").alias("a"), F.explode(F.sequence("shard", F.col("shards") - 1)).alias("b"))
    asked = built.select(*shared, "near", F.explode(F.sequence(F.lit(0), "shard")).alias("a"), F.col("shard").alias("b"))
    asked = asked.withColumnsRenamed({c: f"graph_{c}" for c in ("label", "length", "a", "b")})

    def look_up(queries: pd.DataFrame, stock: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or stock.empty:
            return pd.DataFrame({"node": [], "beside": [], "reached": []}, dtype="int64")
        own = queries["a"].iloc[0] == queries["b"].iloc[0]
        stock, queries = stock.sort_values("place"), queries.sort_values("place")
        graph = Graph.of(_unit(stock["embedding"]), [[layer.tolist() for layer in at] for at in stock["near"]])
        found = search(graph, _unit(queries["embedding"]), least, own=own)
        x, y = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found).astype(np.int64)
        if own:  # one of two neighbours may find the other without being found
            x, y = np.divmod(np.unique(np.minimum(x, y) * len(stock) + np.maximum(x, y)), len(stock))
            x, y, members = x[x != y], y[x != y], stock
        else:
            y, members = y + len(queries), pd.concat([queries, stock])
        beside, root = tally(x, y, members["copies"].to_numpy())
        node = members["node"].to_numpy()
        return pd.DataFrame({"node": node, "beside": beside, "reached": node[root]})[beside > 0]

    found = asking.groupBy("label", "length", "a", "b").cogroup(asked.groupBy("graph_label", "graph_length", "graph_a", "graph_b"))
    links = stored(found.applyInPandas(look_up, "node bigint, beside bigint, reached bigint"), "vector-links")
    beside = links.groupBy("node").agg(F.sum("beside").alias("beside"))
    # Nodes are numbered in no order, so each component looks for its smallest vec_id.
    reached = connected_components(links.select("node", "reached"))
    reached = reached.union(reached.select("component", "component").distinct()).join(nodes.select("node", "first"), "node")
    smallest = reached.groupBy("component").agg(F.min("first").alias("component_id"))
    reached = reached.join(smallest, "component").select("node", "component_id")
    named = nodes.join(beside, "node", "left").join(reached, "node", "left")
    named = named.select("label", "embedding", (F.col("copies") - 1 + F.coalesce("beside", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"))
    kept = rows.where(usable).join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return kept.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
