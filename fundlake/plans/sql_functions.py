"""The warehouse's table functions for SQL users: ``SELECT * FROM compute_aum(DATE'2025-12-31')``."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fundlake.config import METRIC_COLUMNS
from fundlake.plans.warehouse import Warehouse

#: Assets under management per fund: each investor's latest holding at the date times the fund's latest price.
COMPUTE_AUM = """
CREATE OR REPLACE TEMPORARY FUNCTION compute_aum(as_of DATE DEFAULT NULL)
RETURNS TABLE (scheme_code STRING, fund_name STRING, amc_name STRING, total_units DECIMAL(38,4), nav_price DECIMAL(18,4),
               aum_inr DECIMAL(38,4))
RETURN WITH held AS (
    SELECT scheme_code, max_by(current_units_held, month_start) AS units FROM fact_sip
    WHERE month_start <= coalesce(compute_aum.as_of, (SELECT max(date) FROM fact_nav)) GROUP BY investor_id, scheme_code
), priced AS (
    SELECT scheme_code, max_by(nav, date) AS nav_price FROM fact_nav
    WHERE date <= coalesce(compute_aum.as_of, (SELECT max(date) FROM fact_nav)) GROUP BY scheme_code
), total AS (
    SELECT scheme_code, CAST(sum(units) AS DECIMAL(28,4)) AS total_units FROM held GROUP BY scheme_code
)
SELECT t.scheme_code, f.fund_name, f.amc_name, t.total_units, p.nav_price,
       CAST(floor(t.total_units) * p.nav_price + round(CAST(t.total_units - floor(t.total_units) AS DECIMAL(4,4)) * p.nav_price, 4) AS DECIMAL(38,4))
FROM total t JOIN priced p USING (scheme_code) LEFT JOIN dim_fund f USING (scheme_code)
WHERE t.total_units > 0
"""

#: The best funds of a sub-category by one metric, named in lower case.
TOP_FUNDS = """
CREATE OR REPLACE TEMPORARY FUNCTION top_funds_by_category(category STRING, metric STRING DEFAULT 'cagr_3y', top_n INT DEFAULT 10)
RETURNS TABLE (rank_pos INT, scheme_code STRING, fund_name STRING, sub_category STRING, amc_name STRING, metric_value DOUBLE)
RETURN WITH ranked AS (
    SELECT r.scheme_code, f.fund_name, f.sub_category, f.amc_name, r.metric_value,
           row_number() OVER (ORDER BY r.metric_value DESC, r.scheme_code) AS rank_pos
    FROM scheme_metrics r JOIN dim_fund f USING (scheme_code)
    WHERE f.sub_category = top_funds_by_category.category AND r.metric = top_funds_by_category.metric AND r.metric_value IS NOT NULL
)
SELECT rank_pos, scheme_code, fund_name, sub_category, amc_name, metric_value FROM ranked WHERE rank_pos <= top_funds_by_category.top_n
"""


def register(spark: SparkSession, w: Warehouse) -> None:
    """Make the warehouse's tables temporary views of the session, and define both functions over them."""
    tables = {"dim_fund": w.dim_fund, "fact_sip": w.fact_sip, "fact_nav": w.fact_nav_wide,
              "scheme_metrics": w.feed_fund_metrics.select("scheme_code", F.stack(
                  F.lit(len(METRIC_COLUMNS)), *[x for c in METRIC_COLUMNS for x in (F.lit(c), F.col(c))]).alias("metric", "metric_value"))}
    for name, rows in tables.items():
        rows.createOrReplaceTempView(name)
    spark.sql(COMPUTE_AUM)
    spark.sql(TOP_FUNDS)
