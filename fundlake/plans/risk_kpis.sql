-- Headline risk figures across funds.
SELECT avg(std_dev_1y) AS avg_volatility, min(max_drawdown) AS worst_drawdown, 6.5 AS rf,
       avg(sharpe_ratio) AS avg_sharpe, avg(sortino_ratio) AS avg_sortino, avg(beta) AS avg_beta, avg(alpha) AS avg_alpha
FROM fund_metrics
