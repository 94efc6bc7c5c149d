"""Vectorized Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the table count of each dish, so that count is sampled
directly and the customer-to-table assignments are marginalized out. Their total weight is a generalized Stirling number
(Teh, 2006; Buntine and Hutter, 2012). One draw therefore resamples all customers of a dish, however many there are.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tallymap.llm.arrays import splitmix64

# Stirling ratios are exact up to this customer count. Above it they depend mostly on tables per customer, and are
# approximated from the last row of the lookup table.
_MAX_EXACT_CUSTOMERS = 512
# Products of fewer odds than this cannot overflow; longer ones are computed in log space.
_SHORT_PRODUCT = 16
# Up to this customer count, every possible table count is evaluated.
_WHOLE_RANGE = 256
_CELLS_PER_BATCH = 2**14
_TINY = np.finfo(float).tiny


@dataclass(frozen=True)
class RestaurantParams:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength must be positive."
            )

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | float,
        total_tables: np.ndarray | float,
        p_parent: np.ndarray | float,
    ) -> np.ndarray:
        """Return each dish's predictive probability, from its existing tables or a new table drawn from the parent."""
        new_table_weight = self.strength + self.discount * total_tables
        return (customers - self.discount * tables + new_table_weight * p_parent) / (
            self.strength + total_customers
        )

    def reseat(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_tables: np.ndarray | float,
        p_parent: np.ndarray | float,
        parent_gain: float,
        seeds: np.ndarray,
    ) -> np.ndarray:
        """Resample each dish's table count, conditioned on the rest of the seating arrangement.

        ``total_tables`` is the table count of the dish's restaurant. ``p_parent`` is the dish's probability in the
        parent restaurant; each new table adds a customer there and increases it by ``parent_gain``. Draws are
        deterministic given ``seeds`` and the other arguments. Dishes with hundreds of customers are sampled within a
        randomly offset window around the current count, many standard deviations wide, which preserves the stationary
        distribution.
        """
        sampled = tables.copy()
        active = np.flatnonzero(customers > 1)
        customers, tables, total_tables, p_parent, seeds = (
            np.broadcast_to(arr, sampled.shape)[active]
            for arr in (customers, tables, total_tables, p_parent, seeds)
        )
        base_weight = self.strength + self.discount * (total_tables - tables)
        p_base = p_parent - parent_gain * tables
        log_widths = np.ceil(
            np.log2(np.minimum(customers, np.sqrt(_WHOLE_RANGE * customers)))
        ).astype(np.int8)
        for log_width in np.flatnonzero(np.bincount(log_widths)).tolist():
            width = 2**log_width
            group = np.flatnonzero(log_widths == log_width)
            for dishes in np.array_split(
                group, min(len(group) * width // _CELLS_PER_BATCH + 1, len(group))
            ):
                n = customers[dishes]
                rand_bits = splitmix64(seeds[dishes])
                is_full_range = width <= _WHOLE_RANGE
                start = (
                    1
                    if is_full_range
                    else tables[dishes] - (rand_bits & (width - 1)).view(np.int64)
                )
                table_counts = start + np.arange(width - 1)[:, None]
                clipped = (
                    table_counts if is_full_range else np.clip(table_counts, 1, n - 1)
                )
                odds = (base_weight[dishes] + self.discount * clipped) * (
                    p_base[dishes] + parent_gain * clipped
                )
                odds = np.maximum(odds, _TINY) * self._stirling_ratios(n, clipped)
                cdf = _cumulative_weights(odds, table_counts, n)
                sampled[active[dishes]] = start + (
                    cdf <= cdf[-1] * ((rand_bits >> 32) / 2**32)
                ).sum(axis=0)
        return sampled

    def _stirling_ratios(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the ratio of generalized Stirling numbers ``S(customers, tables + 1) / S(customers, tables)``."""
        if customers.max() <= _WHOLE_RANGE:
            return self._scaled_ratios[customers, tables] / tables
        row = np.minimum(customers, _MAX_EXACT_CUSTOMERS)
        column = 1 + ((tables - 1) * ((row - 1) / (customers - 1))).astype(np.int64)
        return self._scaled_ratios[row, column] / tables

    @cached_property
    def _scaled_ratios(self) -> np.ndarray:
        """Lookup table of ``k * S(n, k + 1) / S(n, k)``, indexed by ``[n, k]``.

        Built from the recurrence ``S(n + 1, k) = S(n, k - 1) + (n - k * d) * S(n, k)``.
        """
        scaled = np.zeros((_MAX_EXACT_CUSTOMERS + 1,) * 2)
        ratios = np.zeros(1)
        for n in range(1, _MAX_EXACT_CUSTOMERS):
            k = np.arange(1, n + 1)
            inv_ratios = np.append(0, 1 / ratios[:-1])
            ratios = np.append(
                (1 + (n - (k + 1) * self.discount) * ratios)
                / (inv_ratios + n - k * self.discount),
                0,
            )
            scaled[n + 1, k] = k * ratios[:-1]
        return scaled


def _cumulative_weights(
    odds: np.ndarray, table_counts: np.ndarray, customers: np.ndarray
) -> np.ndarray:
    """Return the unnormalized CDF of table counts from ``table_counts[0]``, given the ``odds`` of each extra table."""
    weights = np.ones((len(odds) + 1, len(customers)))
    if len(odds) < _SHORT_PRODUCT:
        for i, factor in enumerate(odds):
            np.multiply(weights[i], factor, out=weights[i + 1])
        for prev, curr in pairwise(weights):
            curr += prev
        return weights
    weights[1:] = np.maximum(odds, _TINY)
    candidates = np.vstack([table_counts[:1], table_counts + 1])
    log_weights = np.where(
        (candidates >= 1) & (candidates <= customers),
        np.log(weights).cumsum(axis=0),
        -np.inf,
    )
    return np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
