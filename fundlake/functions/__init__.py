"""Column expressions shared by the operators (all built-in Spark functions)."""

from fundlake.functions.dates import date_key, financial_quarter, financial_year, local_date
from fundlake.functions.money import rupee_label, txn_hash
from fundlake.functions.text import (
    amc_short_name,
    base_fund_name,
    category_parts,
    missing_isin_to_null,
    option_type,
    plan_type,
    strip_ws,
    txn_type_canonical,
)

__all__ = [
    "amc_short_name", "base_fund_name", "category_parts", "date_key", "financial_quarter",
    "financial_year", "local_date", "missing_isin_to_null", "option_type", "plan_type",
    "rupee_label", "strip_ws", "txn_hash", "txn_type_canonical",
]
