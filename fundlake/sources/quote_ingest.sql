-- Latest fetch per ticker and quote instant, for listed tickers only.
SELECT q.ticker, q.date,
       arg_max(q.open, q.fetch_timestamp) AS open, arg_max(q.high, q.fetch_timestamp) AS high,
       arg_max(q.low, q.fetch_timestamp) AS low, arg_max(q.close, q.fetch_timestamp) AS close,
       arg_max(q.adj_close, q.fetch_timestamp) AS adj_close, arg_max(q.volume, q.fetch_timestamp) AS volume,
       arg_max(q.dividends, q.fetch_timestamp) AS dividends,
       arg_max(q.stock_splits, q.fetch_timestamp) AS stock_splits,
       arg_max(q.fund_name, q.fetch_timestamp) AS fund_name, any_value(t.source) AS source,
       max(q.fetch_timestamp) AS fetch_timestamp
FROM price_quotes q JOIN quote_tickers t ON q.ticker = t.ticker
GROUP BY q.ticker, q.date
