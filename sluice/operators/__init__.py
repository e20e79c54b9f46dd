"""Reusable relational operators built from DataFrame primitives."""

from sluice.operators.computed import with_computed
from sluice.operators.lookup import bounded_broadcast, lookup
from sluice.operators.ranking import rank_top_k, rank_top_k_within

__all__ = [
    "bounded_broadcast",
    "lookup",
    "rank_top_k",
    "rank_top_k_within",
    "with_computed",
]
