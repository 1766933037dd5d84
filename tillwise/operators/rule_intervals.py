"""How certain the lift of a basket rule is, by the bootstrap.

A bootstrap draws as many baskets as there are, with replacement, and measures the rule among
them. A rule's lift depends on four numbers only: the baskets with both sides, with one side
or the other, and with neither. Among baskets drawn at random these follow a multinomial
distribution, so drawing the four numbers is the same as drawing all baskets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillwise.operators.baskets import RULE_COUNTS

DRAWS = 10_000


def lift_interval(both: int, antecedent: int, consequent: int, baskets: int, draws: int = DRAWS) -> tuple[float, float]:
    """The 2.5th and 97.5th percentiles of a rule's lift over bootstrap draws.

    Draws in which a side never occurs don't count. Equal counts give equal intervals.
    """
    cells = np.array([both, antecedent - both, consequent - both, baskets - antecedent - consequent + both])
    drawn = np.random.default_rng(cells).multinomial(baskets, cells / baskets, size=draws).astype(float)
    sides = (drawn[:, 0] + drawn[:, 1]) * (drawn[:, 0] + drawn[:, 2])
    lifts = drawn[sides > 0, 0] * baskets / sides[sides > 0]
    low, high = np.percentile(lifts, [2.5, 97.5])
    return float(low), float(high)


def rule_confidence_intervals(rules: DataFrame) -> DataFrame:
    """Each rule with its lift and the bounds within which 95% of the bootstrap draws lie.

    ``rules`` come from :func:`tillwise.operators.baskets.association_rules` with their counts.
    Rules with equal counts share their draws.
    """

    def intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for counts in batches:
            bounds = [lift_interval(*map(int, row)) for row in zip(*[counts[c] for c in order])]
            yield counts.assign(lift_low=[low for low, _ in bounds], lift_high=[high for _, high in bounds])

    order = ["basket_count", "antecedent_count", "consequent_count", "baskets"]
    counts = rules.select(*RULE_COUNTS).distinct()
    found = counts.mapInPandas(intervals, f"{', '.join(f'{c} bigint' for c in RULE_COUNTS)}, lift_low double, lift_high double")
    return rules.join(found, RULE_COUNTS).select("antecedents", "consequents", "lift", "lift_low", "lift_high")
