"""fundlake: an investment-fund warehouse built on Spark DataFrames.

Landed NAV feeds, exchange quotes and investor transactions are parsed,
cleaned and quality-checked, loaded into a star schema with repeatable
upserts, and turned into per-fund return and risk metrics, views,
rankings and dashboard measures.  Every step is a lazy DataFrame plan.
"""

from fundlake.config import Params
from fundlake.plans.warehouse import Warehouse

__all__ = ["Params", "Warehouse"]
