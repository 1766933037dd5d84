"""tillwise: retail customer analytics as composable Spark DataFrame operations.

From raw invoice lines the library profiles and cleans the data, scores customers
by recency, frequency and monetary value (RFM), segments them with k-means, values
them historically and with the BG/NBD and Gamma-Gamma purchase models, and mines
frequent itemsets and association rules. Every operator takes and returns Spark
DataFrames, so the work runs distributed and Catalyst plans it end to end.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
