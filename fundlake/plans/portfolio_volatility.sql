-- AUM-weighted volatility of the held funds, feed-scheme volatilities, no covariance.
WITH j AS (
    SELECT a.aum_inr, m.std_dev_1y FROM fund_aum a LEFT JOIN feed_fund_metrics m USING (scheme_code)
)
SELECT CASE WHEN sum(aum_inr) <> 0
            THEN CAST(sum(aum_inr * std_dev_1y) FILTER (WHERE std_dev_1y IS NOT NULL) AS DOUBLE) / CAST(sum(aum_inr) AS DOUBLE)
       END AS portfolio_volatility
FROM j
