"""Money expressions: the transaction content hash and Indian-unit labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CRORE = 10_000_000
LAKH = 100_000


def txn_hash(investor_id: Column, scheme_code: Column, txn_date: Column,
             amount: Column, txn_type: Column) -> Column:
    """Lower-case hex SHA-256 of the transaction's content fields joined by '|'.

    The date is written yyyy-MM-dd and the amount rounded half up to exactly
    two decimals, so identical same-day transactions share a hash.  An amount
    of more digits than a decimal holds is written as the number it is.
    """
    amount_text = F.coalesce(amount.try_cast("decimal(38,2)").cast("string"), amount.cast("string"))
    return F.sha2(F.concat_ws("|", investor_id, scheme_code,
                              F.date_format(txn_date, "yyyy-MM-dd"), amount_text, txn_type), 256)


def rupee_label(total: Column) -> Column:
    """'₹1.23 Cr' from ten million up, '₹4.56 L' from a hundred thousand, else '₹7,890'."""
    dec = total.cast("decimal(38,4)")
    # Round the rupees first: the division is then exact, and no value is rounded twice.
    crore = (F.round(dec, -5) / F.lit(CRORE)).cast("decimal(38,2)").cast("string")
    lakh = (F.round(dec, -3) / F.lit(LAKH)).cast("decimal(38,2)").cast("string")
    whole = F.format_number(F.round(dec, 0), 0)
    return (F.when(dec >= CRORE, F.concat(F.lit("₹"), crore, F.lit(" Cr")))
            .when(dec >= LAKH, F.concat(F.lit("₹"), lakh, F.lit(" L")))
            .otherwise(F.concat(F.lit("₹"), whole)))
