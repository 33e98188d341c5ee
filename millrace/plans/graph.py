"""Link-graph jobs: degrees, dangling pages and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.catalog import table
from millrace.operators import graph, visitors
from millrace.session import run_dir
from millrace.sources.sinks import write_text
from millrace.sources.text import scan_delimited, scan_lines

DAMPING = 0.85
STEPS = 10


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "links").select("src", "dst")


def link_transition_weights(spark, data_dir):
    """Weight 1 / out-degree of every distinct link."""
    return graph.transition_weights(_links(spark, data_dir))


def node_degrees(spark, data_dir):
    """In- and out-degrees with and without repeated links."""
    return graph.node_degrees(_links(spark, data_dir))


def dangling_pages(spark, data_dir):
    """Pages linked to that link nowhere."""
    return graph.dangling_pages(_links(spark, data_dir))


def pagerank_one_step(spark, data_dir):
    """One rank step from ranks of one, not normalised."""
    g = graph.RankGraph(_links(spark, data_dir), DAMPING)
    path = f"{run_dir(spark, 'pagerank_one_step')}/ranks"
    ones = g.initial()
    g.write_step(ones, g.stats(ones), path)
    g.release()
    return spark.read.parquet(path).select("id", "rank")


def run_pagerank(spark: SparkSession, links: DataFrame, state_dir: str, steps: int = STEPS,
                 damping: float = DAMPING) -> DataFrame:
    """Ten damped steps normalised to sum one; resumable from ``state_dir``."""
    g = graph.RankGraph(links, damping)
    try:
        ranks = graph.run_steps(spark, g, steps, state_dir)
        return graph.normalise(ranks)
    finally:
        g.release()


def run_pagerank_files(spark: SparkSession, links: str, ranks: str, pages: DataFrame, out: str, steps: int = STEPS,
                       damping: float = DAMPING) -> DataFrame:
    """Rank pages from text files of links (``src,dst``) and earlier ranks (``id,rank``).

    ``pages`` (``id``) lists pages to rank beside those in the files.  The new
    ranks go to ``out`` as ``id,rank`` text, from which a later run can start.
    Lines that cannot be read are left out; an id's greatest earlier rank counts.
    """
    def rows(paths, columns):
        return scan_delimited(scan_lines(spark, paths), columns).where("ok").drop("ok")

    given = rows(ranks, [("id", "bigint"), ("rank", "double")])
    nodes = pages.select("id").union(given.select("id")).where("id is not null")
    g = graph.RankGraph(rows(links, [("src", "bigint"), ("dst", "bigint")]), damping, pages=nodes)
    try:
        start = given.groupBy("id").agg(F.max("rank").alias("rank"))
        result = graph.normalise(graph.run_steps(spark, g, steps, run_dir(spark, "pagerank-files"), given=start))
        write_ranks(result, out)
        return result
    finally:
        g.release()


def pagerank(spark, data_dir):
    """Ranks after ten steps, normalised to sum one."""
    return run_pagerank(spark, _links(spark, data_dir), run_dir(spark, "pagerank"))


def top_ranked_pages(spark, data_dir):
    """The hundred highest-ranked pages."""
    return graph.top_ranked(pagerank(spark, data_dir), 100)


def pagerank_converged(spark, data_dir):
    """Ranks stepped until the normalised ranks change by under 1e-9 (at most 500 steps)."""
    g = graph.RankGraph(_links(spark, data_dir), DAMPING)
    try:
        ranks, steps = graph.run_until_stable(spark, g, run_dir(spark, "pagerank_converged"))
    finally:
        g.release()
    return ranks.select("id", "rank", F.lit(steps).cast("int").alias("steps"))


def click_depth(spark, data_dir, starts=(1,)):
    """How many clicks each page lies from the start pages."""
    return graph.click_depths(_links(spark, data_dir), list(starts), run_dir(spark, "click-depth"))


def run_visit_ranks(lines: DataFrame, out: str, steps: int = STEPS, damping: float = DAMPING) -> DataFrame:
    """Rank pages by the moves between them in visits of beacon lines.

    Moves and their counts go to ``out/moves`` as ``from_page, to_page, n``.
    Pages are numbered for the rank steps; without moves all rank the same.
    """
    spark = lines.sparkSession
    visitors.visit_hits(lines).select("page", "came_from").groupBy("page", "came_from").agg(
        F.count(F.lit(1)).alias("n")).write.parquet(f"{out}/views")
    views = spark.read.parquet(f"{out}/views")
    views.where("came_from <> page").select(F.col("came_from").alias("from_page"), F.col("page").alias("to_page"), "n").write.parquet(
        f"{out}/moves")
    # numbers are stored, because another run of the same plan could give others
    views.select("page").distinct().withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{out}/pages")
    pages, moves = spark.read.parquet(f"{out}/pages"), spark.read.parquet(f"{out}/moves")
    number = lambda column, name: pages.select(F.col("page").alias(column), F.col("id").alias(name))
    links = moves.join(number("from_page", "src"), "from_page").join(number("to_page", "dst"), "to_page").select("src", "dst", "n")
    leaving = links.groupBy("src").agg(F.sum("n").alias("all"))
    weights = links.join(leaving, "src").select("src", "dst", (F.col("n") / F.col("all")).alias("weight"))
    g = graph.RankGraph(links, damping, pages=pages, weights=weights)
    try:
        ranks = graph.normalise(graph.run_steps(spark, g, steps, f"{out}/steps"))
        arrivals = links.groupBy(F.col("dst").alias("id")).agg(F.sum("n").alias("moves_in"))
        return pages.join(ranks, "id").join(arrivals, "id", "left").select(
            "page", F.coalesce("moves_in", F.lit(0)).alias("moves_in"), F.coalesce("rank", F.lit(1 / max(1, g.n))).alias("rank"))
    finally:
        g.release()


def visit_page_ranks(spark, data_dir):
    """Pages ranked by how visitors move between them."""
    lines = table(spark, data_dir, "beacon_lines").select("file_path", "line")
    return run_visit_ranks(lines, run_dir(spark, "visit-ranks"))


def write_ranks(ranks: DataFrame, out: str) -> None:
    """Write ``id,rank`` text lines."""
    write_text(ranks, out, F.concat_ws(",", F.col("id").cast("string"), F.col("rank").cast("string")),
               mode="overwrite")
