"""vitrine: Spark jobs that turn nested museum catalogue records into analysis-ready tables.

The same nested records are reshaped three ways:

* a normalized model of eight constrained tables (``vitrine.models.normalized``),
* a star schema of eight dimensions and an artifact fact (``vitrine.models.star``),
* a keyed item table, one wide row per media URL (``vitrine.models.items``).

Every surrogate key is a slot number in record storage order (``vitrine.models.indexed``),
computed with a two-level prefix sum so that no step funnels all rows through one task.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
