-- Number of funds in each risk tier present.
SELECT risk_tier, count(*) AS fund_count FROM risk_summary GROUP BY risk_tier
