"""Groups of products that are bought together, from a weighted graph of products.

Two products are linked if they are found together on enough invoices and more often than
chance would have it. Groups are those of high modularity: much weight inside, little between.
They are found by the Louvain method. Each product moves to the neighbouring group that gains
most, until hardly any wants to move; then each group becomes one node and the search is
repeated between groups. All products decide at once here, which would let two of them swap
places forever, so only a random half of them may move in each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.baskets import association_rules, itemsets_apriori, reaches
from tillwise.session import stored

#: Steps at one level, at most; later ones move few products and gain little.
STEPS = 12
#: Share of the nodes that may still want to move when a level ends.
SETTLED = 0.02


def product_links(lines: DataFrame, min_support: float = 0.001, min_lift: float = 3.0) -> DataFrame:
    """(a, b, weight) for products that share at least ``min_support`` of all baskets with a
    lift above ``min_lift``, in both directions; the weight is the number of shared baskets."""
    rules = association_rules(itemsets_apriori(lines, min_support, max_size=2), "lift", min_lift)
    linked = rules.where(reaches("lift", min_lift, strictly=True))
    return linked.select(F.col("antecedents")[0].alias("a"), F.col("consequents")[0].alias("b"), F.col("basket_count").cast("double").alias("weight"))


def product_communities(links: DataFrame) -> DataFrame:
    """Each linked product with its ``community``, named after its smallest member by code
    point, and the number of ``products`` in it.

    ``links`` has every link in both directions. Steps are aggregations and joins that grow with
    the links, and each is stored.
    """
    links = stored(links)
    total = links.agg(F.sum("weight")).first()[0]
    found = stored(links.select(F.col("a").alias("description"), F.col("a").alias("community")).distinct())
    while total:
        moved = _settled(links, total)
        if moved.where("node != community").isEmpty():
            break
        names = moved.withColumnsRenamed({"node": "from", "community": "to"})
        found = stored(found.join(names, F.col("community") == F.col("from")).select("description", F.col("to").alias("community")))
        for end in "ab":
            links = links.join(names, F.col(end) == F.col("from")).withColumn(end, F.col("to")).drop("from", "to")
        links = stored(links.groupBy("a", "b").agg(F.sum("weight").alias("weight")))
    named = found.groupBy("community").agg(F.min("description").alias("name"), F.count(F.lit(1)).alias("products"))
    return found.join(named, "community").select("description", F.col("name").alias("community"), "products")


def _settled(links: DataFrame, total: float) -> DataFrame:
    """Nodes with the group in which they settle (node, community)."""
    state = links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("strength"))
    state = stored(state.select("node", F.col("node").alias("community"), "strength"))
    nodes, between = state.count(), links.where("a != b")
    for step in range(STEPS):
        held = state.groupBy("community").agg(F.sum("strength").alias("held"))
        near = between.join(state, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"), "community").agg(F.sum("weight").alias("shared"))
        near = near.unionByName(state.select("node", "community", F.lit(0.0).alias("shared")))
        near = near.groupBy("node", "community").agg(F.sum("shared").alias("shared")).join(held, "community")
        options = near.join(state.select("node", F.col("community").alias("own"), "strength"), "node")
        stays = F.col("community") == F.col("own")
        others = F.col("held") - F.when(stays, F.col("strength")).otherwise(0.0)
        options = options.withColumn("gain", F.col("shared") - F.col("strength") * others / total)
        best = options.groupBy("node", "own", "strength").agg(
            F.max(F.struct("gain", "community")).alias("best"), F.max(F.when(stays, F.col("gain"))).alias("gain")
        )
        wants = F.col("best.gain") > F.col("gain") + 1e-9
        moves = wants & (F.pmod(F.xxhash64("node", F.lit(step)), F.lit(2)) == 0)
        state = stored(best.select("node", F.when(moves, F.col("best.community")).otherwise(F.col("own")).alias("community"), "strength", wants.alias("wants")))
        if state.where("wants").count() <= SETTLED * nodes:
            break
        state = state.drop("wants")
    return state.select("node", "community")
