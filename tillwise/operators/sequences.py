"""Products that customers buy on later invoices after others.

A sequence is an ordered list of products, which may recur. A customer follows it with
invoices at strictly increasing times, of which the first holds the first product, the next
the second, and so on. Frequent sequences are grown one product at a time: whoever follows a
sequence also follows it without any of its products, so a longer one can only be frequent if
its parts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.baskets import min_basket_count
from tillwise.session import cut_lineage, stored


def purchase_times(lines: DataFrame) -> DataFrame:
    """(customer_id, item, times): when a customer bought a product, earliest first.

    An invoice counts at its earliest time, for all of its products.
    """
    known = lines.where("customer_id is not null and invoice_no is not null and description is not null")
    invoices = known.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_ts").alias("ts"), F.collect_set("description").alias("items")
    )
    bought = invoices.select("customer_id", F.explode("items").alias("item"), "ts")
    return bought.groupBy("customer_id", "item").agg(F.array_sort(F.collect_set("ts")).alias("times"))


def purchase_sequences(lines: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Sequences of two or more products that at least ``min_support`` of all customers follow.

    ``products``, ``customers``, ``support`` (among all customers) and ``confidence`` (among
    the followers of the sequence without its last product). The threshold is inclusive and
    compared on whole counts, and lengths have no limit.

    For each customer and sequence only the earliest time is kept at which the sequence can
    be complete: any continuation that is possible at all is possible from there. So a
    customer has one row per followed sequence however many invoices they have. Each length
    is checkpointed. The frequent sequences themselves are few and stored as a table, whose size
    Spark knows: it then sends them to the followers instead of shuffling all followers.
    """
    times = cut_lineage(purchase_times(lines))
    everyone = times.select("customer_id").distinct().count()
    need = min_basket_count(min_support, everyone)

    def frequent(followers: DataFrame) -> DataFrame:
        return stored(followers.groupBy("products").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= need))

    state = times.select("customer_id", F.array("item").alias("products"), F.element_at("times", 1).alias("done"))
    level = frequent(state)
    held = cut_lineage(times.join(level.select(F.element_at("products", 1).alias("item")), "item", "left_semi"))
    state, levels = state.join(level, "products", "left_semi").select("customer_id", "products", "done"), [level]
    while not level.isEmpty():
        extended = _continued(state, held, level if len(levels) > 1 else None)
        level = frequent(extended)
        state = cut_lineage(extended.join(level, "products", "left_semi"))
        levels.append(level)

    found = levels[0]
    for more in levels[1:]:
        found = found.unionByName(more)
    shorter = found.select(F.col("products").alias("start"), F.col("customers").alias("start_customers"))
    start = F.slice("products", 1, F.size("products") - 1)
    return found.where(F.size("products") > 1).join(shorter, start == F.col("start")).select(
        "products", "customers", (F.col("customers") / everyone).alias("support"),
        (F.col("customers") / F.col("start_customers")).alias("confidence"),
    )


def _continued(state: DataFrame, held: DataFrame, level: DataFrame | None) -> DataFrame:
    """Followers of sequences that are one product longer.

    From the third product on, a sequence is continued only by products that make the
    sequence without its first product a frequent one too.
    """
    if level is None:
        pairs = state.join(held, "customer_id")
    else:
        ends = level.select(
            F.slice("products", 1, F.size("products") - 1).alias("shared"), F.element_at("products", -1).alias("item")
        )
        starts = level.select("products", F.slice("products", 2, F.size("products") - 1).alias("shared"))
        pairs = state.join(starts.join(ends, "shared").drop("shared"), "products").join(held, ["customer_id", "item"])
    later = F.filter("times", lambda t: t > F.col("done"))
    return pairs.where(F.element_at("times", -1) > F.col("done")).select(
        "customer_id", F.concat("products", F.array("item")).alias("products"), F.element_at(later, 1).alias("done")
    )
