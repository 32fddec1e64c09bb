-- Every landed transaction-type text with its canonical type and row count.
SELECT transaction_type AS raw_type,
       CASE upper(trim(transaction_type, E' \t\n\x0B\f\r'))
            WHEN 'SIP' THEN 'SIP' WHEN 'LUMPSUM' THEN 'Lumpsum' WHEN 'REDEMPTION' THEN 'Redemption'
            ELSE 'Unknown' END AS transaction_type,
       count(*) AS rows
FROM fund_txns GROUP BY 1
