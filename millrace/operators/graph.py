"""Link-graph measures and PageRank.

A rank step maps ranks ``r`` to
``r'(i) = (1 - d) / N * M + d * sum over links (j, i) of w(j, i) * r(j)``, with
``w(j, i) = 1 / outdeg(j)`` over distinct links (out-degree counting repeated
links) and ``M`` the total rank of nodes that have an out-link.  Rank held by
nodes without out-links is lost, as is the share of repeated links.

Each step is one join of the link weights with the ranks on the source, one
aggregation on the target, and a join back onto all nodes.  The step is
linear and homogeneous in ``r``, so the total after a step is known before
it: ``T = sum over sources j of r(j) * ((1 - d) + d * wsum(j))``, with
``wsum(j)`` the sum of j's weights.  That lets every step write normalised
ranks in one pass.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from millrace.fs import children, exists
from millrace.operators.skew import PART, copy_rows, heavy_keys, split_rows
from millrace.session import shuffle_partitions

# Distinct links per partition of the rank steps (about 50 MB of weights);
# small graphs use fewer partitions, since a step is then mostly overhead.
LINKS_PER_PARTITION = 2_000_000

# Largest node count whose ranks (16 bytes per node) are broadcast to every
# task in each step; about 64 MB.
BROADCAST_NODES = 4_000_000


def node_ids(links: DataFrame) -> DataFrame:
    """Every id appearing as source or target."""
    return (links.select(F.col("src").alias("id"))
                 .union(links.select(F.col("dst").alias("id"))).distinct())


def transition_weights(links: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` per distinct link, weight 1 / out-degree with repeats."""
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    return (links.select("src", "dst").distinct()
                 .join(outdeg, "src")
                 .select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("weight")))


def node_degrees(links: DataFrame) -> DataFrame:
    """In- and out-degree per node, with and without repeated links."""
    per_link = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_c"))
    out = per_link.groupBy(F.col("src").alias("id")).agg(
        F.sum("_c").alias("out_links"), F.count(F.lit(1)).alias("out_distinct"))
    inn = per_link.groupBy(F.col("dst").alias("id")).agg(
        F.sum("_c").alias("in_links"), F.count(F.lit(1)).alias("in_distinct"))
    return (out.join(inn, "id", "full")
               .select("id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ["out_links", "out_distinct", "in_links", "in_distinct"]]))


def dangling_pages(links: DataFrame) -> DataFrame:
    """Ids linked to but never linking, with the number of links reaching them.

    Links are counted per target first (hub targets collapse to one row
    each before any shuffle), then targets that are also sources are removed.
    """
    in_counts = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links"))
    sources = links.select(F.col("src").alias("id")).distinct()
    return in_counts.join(sources, "id", "left_anti")


def click_depths(links: DataFrame, starts: list[int], folder: str) -> DataFrame:
    """``id, depth``: the fewest links that lead from any start page to each page, null if none do.

    Each depth's pages are written below ``folder`` and only they are followed
    further, so every link is followed once.
    """
    spark = links.sparkSession
    links.select("src", "dst").where("src <> dst").distinct().write.parquet(f"{folder}/links")
    steps, pages, depth = spark.read.parquet(f"{folder}/links"), node_ids(links), 0
    newest = pages.where(F.col("id").isin(starts))
    while True:
        newest.write.parquet(f"{folder}/pages/depth={depth}")
        found = spark.read.schema("id bigint, depth int").parquet(f"{folder}/pages")
        last = found.where(F.col("depth") == depth).select(F.col("id").alias("src"))
        if last.isEmpty():
            return pages.join(found, "id", "left").select("id", "depth")
        newest = steps.join(last, "src", "left_semi").select(F.col("dst").alias("id")).distinct().join(found, "id", "left_anti")
        depth += 1


class RankGraph:
    """Link weights and node set prepared once and kept for all rank steps.

    Weights are hash-partitioned on the source and nodes on the id with the
    same partition count, so the per-step joins reuse that layout instead of
    re-shuffling the links every step.  Nodes carry ``wsum`` (the sum of
    their out-link weights, null without out-links), so the two scalars the
    next step needs (``m``, rank held by nodes with out-links, and ``t``, the
    total after the step) are observed while a step's ranks are written:
    one job per step, with the scalars entering the next plan as literals.
    """

    def __init__(self, links: DataFrame, damping: float = 0.85, partitions: int | None = None,
                 pages: DataFrame | None = None, weights: DataFrame | None = None):
        """``pages`` (``id``) adds nodes that no link names; ``weights`` replaces those of ``transition_weights``."""
        spark = links.sparkSession
        self.damping = damping
        weights = (transition_weights(links) if weights is None else weights).persist(StorageLevel.MEMORY_AND_DISK)
        n_links = weights.count()
        # At least two hash partitions: a single one is planned as SinglePartition,
        # which the joins below would not recognise as co-partitioned.
        p = partitions or max(2, min(shuffle_partitions(spark), math.ceil(n_links / LINKS_PER_PARTITION)))
        self.partitions = p
        wsum = weights.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("wsum"))
        ids = node_ids(links) if pages is None else node_ids(links).union(pages.select("id")).distinct()
        self.nodes = (ids.join(wsum, "id", "left").repartition(p, "id")
                      .persist(StorageLevel.MEMORY_AND_DISK))
        self.n = self.nodes.count()
        # With a bounded node count the ranks are broadcast each step and the
        # weights sit partitioned by target, so summing per target and
        # joining onto the nodes need no shuffle.  Otherwise the weights are
        # partitioned by source and the ranks are shuffled to meet them.
        self.broadcast_ranks = self.n <= BROADCAST_NODES
        self.hubs = None
        self.base = (1.0 - damping) / self.n if self.n else 0.0
        if self.broadcast_ranks:
            # One zero-weight entry per node (src = dst = id) rides along with
            # the links: the per-target sum then also returns every node's
            # previous rank and wsum, so a step needs no join back onto the
            # nodes and no second broadcast.
            own = self.nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"),
                                    F.lit(0.0).alias("weight"), "wsum", F.lit(True).alias("own"))
            links_in = weights.select("src", "dst", "weight", F.lit(None).cast("double").alias("wsum"),
                                      F.lit(False).alias("own"))
            self.weights = links_in.unionByName(own).repartition(p, "dst").persist(StorageLevel.MEMORY_AND_DISK)
        else:
            # The links of a page with very many of them are split over tasks.
            self.hubs = heavy_keys(weights.select("src"), "src", n_links).persist(StorageLevel.MEMORY_AND_DISK)
            self.weights = split_rows(weights, self.hubs, "src", "dst").repartition(p, "src", PART).persist(
                StorageLevel.MEMORY_AND_DISK)
        self.weights.count()
        weights.unpersist()

    def release(self) -> None:
        for df in (self.weights, self.nodes, self.hubs):
            if df is not None:
                df.unpersist()

    def initial(self, value: float = 1.0, given: DataFrame | None = None) -> DataFrame:
        """Starting ranks: those of ``given`` (``id, rank``), and ``value`` for all other nodes."""
        if given is None:
            return self.nodes.select("id", F.lit(value).alias("rank"), "wsum")
        return self.nodes.join(given.select("id", F.col("rank").alias("_given")), "id", "left").select(
            "id", F.coalesce("_given", F.lit(value)).alias("rank"), "wsum")

    def metrics(self, has_change: bool) -> list:
        d = self.damping
        out = [F.sum(F.when(F.col("wsum").isNotNull(), F.col("rank"))).alias("m"),
               F.sum(F.col("rank") * (F.lit(1.0 - d) + F.lit(d) * F.col("wsum"))).alias("t"),
               F.sum("rank").alias("total")]
        if has_change:
            out.append(F.sum("change").alias("change"))
        return out

    def stats(self, ranks: DataFrame) -> dict:
        """The scalars of ``ranks`` computed by an aggregate (used for the starting ranks)."""
        row = ranks.agg(*self.metrics("change" in ranks.columns)).first().asDict()
        return {k: (v if v is not None else 0.0) for k, v in row.items()}

    def write_step(self, ranks: DataFrame, st: dict, path: str, normalise: bool = False,
                   with_change: bool = False) -> dict:
        """Write one step's ranks to ``path`` and return that step's scalars."""
        new = self.step(ranks, st["m"], st["t"], normalise, with_change)
        obs = Observation()
        new.observe(obs, *self.metrics(with_change)).write.mode("overwrite").parquet(path)
        return {k: (v if v is not None else 0.0) for k, v in obs.get.items()}

    def step(self, ranks: DataFrame, m: float, t: float, normalise: bool = False,
             with_change: bool = False) -> DataFrame:
        """One rank step given the scalars of ``ranks``; with ``normalise`` it sums to one.

        With ``with_change`` a column ``change`` holds each node's absolute
        difference from its rank in ``ranks``.
        """
        d = self.damping
        if self.broadcast_ranks:
            return self._step_broadcast(ranks, m, t, normalise, with_change)
        src_ranks = copy_rows(ranks.select(F.col("id").alias("src"), "rank"), self.hubs, "src")
        contrib = (self.weights.join(src_ranks, ["src", PART])
                   .groupBy("dst").agg(F.sum(F.col("weight") * F.col("rank")).alias("_s")))
        scale = (1.0 / t) if normalise and t else 1.0
        new = (self.nodes.join(contrib.withColumnRenamed("dst", "id"), "id", "left")
                   .select("id", ((F.lit(self.base * m) + F.lit(d) * F.coalesce(F.col("_s"), F.lit(0.0)))
                                  * F.lit(scale)).alias("rank"), "wsum"))
        if with_change:
            prev = ranks.select("id", F.col("rank").alias("_prev"))
            new = (new.join(prev, "id", "left")
                      .withColumn("change", F.abs(F.col("rank") - F.coalesce(F.col("_prev"), F.lit(0.0))))
                      .drop("_prev"))
        return new


    def _step_broadcast(self, ranks: DataFrame, m: float, t: float, normalise: bool,
                        with_change: bool) -> DataFrame:
        """The step for bounded node counts: one broadcast join and one per-target sum."""
        d = self.damping
        src_ranks = F.broadcast(ranks.select(F.col("id").alias("src"), "rank"))
        per_node = (self.weights.join(src_ranks, "src")
                    .groupBy(F.col("dst").alias("id"))
                    .agg(F.sum(F.col("weight") * F.col("rank")).alias("_s"),
                         F.max(F.when(F.col("own"), F.col("rank"))).alias("_prev"),
                         F.max(F.when(F.col("own"), F.col("wsum"))).alias("wsum")))
        scale = (1.0 / t) if normalise and t else 1.0
        rank = (F.lit(self.base * m) + F.lit(d) * F.col("_s")) * F.lit(scale)
        cols = ["id", rank.alias("rank"), "wsum"]
        if with_change:
            cols.append(F.abs(rank - F.coalesce(F.col("_prev"), F.lit(0.0))).alias("change"))
        return per_node.select(*cols)


def normalise(ranks: DataFrame, scale: int | None = None) -> DataFrame:
    """Divide every rank by the total (one-row total broadcast to all rows).

    With ``scale`` the result is rounded half-even to that many decimals
    (six gives the classic text output); by default it is not rounded.
    """
    total = ranks.agg(F.sum("rank").alias("_total"))
    rank = F.try_divide(F.col("rank"), F.col("_total"))
    if scale is not None:
        rank = F.bround(rank, scale)
    return ranks.crossJoin(F.broadcast(total)).select("id", rank.alias("rank"))


def top_ranked(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest ranks (ties by id), numbered 1..k.

    An ordered limit keeps the best ``k`` of each partition before merging,
    so only ``k`` rows per partition move; the numbering then runs on ``k`` rows.
    """
    order = [F.col("rank").desc(), F.col("id").asc()]
    best = ranks.select("id", "rank").orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "id", "rank")


RANKS_SCHEMA = "id bigint, rank double, wsum double"
CHANGE_SCHEMA = RANKS_SCHEMA + ", change double"


def read_ranks(spark: SparkSession, path: str, with_change: bool = False) -> DataFrame:
    """Ranks written by a step, read with their known schema (no footer inference)."""
    return spark.read.schema(CHANGE_SCHEMA if with_change else RANKS_SCHEMA).parquet(path)


def run_steps(spark: SparkSession, graph: RankGraph, steps: int, state_dir: str,
              normalise_each: bool = True, given: DataFrame | None = None) -> DataFrame:
    """Apply ``steps`` rank steps from ranks of one, or ``given`` ones, keeping every finished step.

    Step ``k``'s ranks are written to ``state_dir/step=k``; a rerun with the
    same ``state_dir`` resumes after the last finished step.  Writing each
    step also cuts the lineage, so the plan does not grow with the steps.
    Because a step is linear in the ranks, normalising after every step
    gives the same ranks as normalising once at the end.
    """
    done = _finished_steps(spark, state_dir)
    start = max([s for s in done if s <= steps], default=0)
    ranks = graph.initial(given=given) if start == 0 else read_ranks(spark, f"{state_dir}/step={start}")
    st = graph.stats(ranks)
    for k in range(start + 1, steps + 1):
        path = f"{state_dir}/step={k}"
        st = graph.write_step(ranks, st, path, normalise=normalise_each)
        ranks = read_ranks(spark, path)
    return ranks.select("id", "rank")


def run_until_stable(spark: SparkSession, graph: RankGraph, state_dir: str, tol: float = 1e-9,
                     max_steps: int = 500) -> tuple[DataFrame, int]:
    """Step with normalisation until the summed absolute change is under ``tol``.

    Returns the final normalised ranks and the number of steps applied.  The
    starting ranks of one are normalised first; each step's change is
    measured against the previous step's normalised ranks.  Each step is
    written under ``state_dir`` (one job), which keeps the lineage short.
    """
    ranks = graph.initial(1.0 / max(graph.n, 1))
    st = graph.stats(ranks)
    steps = 0
    for k in range(1, max_steps + 1):
        path = f"{state_dir}/step={k}"
        st = graph.write_step(ranks, st, path, normalise=True, with_change=True)
        ranks = read_ranks(spark, path, with_change=True).drop("change")
        steps = k
        if st["change"] < tol:
            break
    return ranks.select("id", "rank"), steps


def _finished_steps(spark: SparkSession, state_dir: str) -> list[int]:
    """Steps whose ranks were written completely (their folder has ``_SUCCESS``)."""
    return [int(name[5:]) for name in children(spark, state_dir)
            if name.startswith("step=") and exists(spark, f"{state_dir}/{name}/_SUCCESS")]
