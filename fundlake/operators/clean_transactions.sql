-- Typed and cleaned transactions: unusable rows dropped, types canonical, repeats kept.
WITH typed AS (
    SELECT regexp_replace(investor_id, '^\s+|\s+$', '', 'g') AS investor_id,
           regexp_replace(scheme_code, '^\s+|\s+$', '', 'g') AS scheme_code,
           coalesce(try_strptime(regexp_replace(transaction_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'),
                    try_strptime(regexp_replace(transaction_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')) AS transaction_date,
           CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount,
           CASE upper(regexp_replace(transaction_type, '^\s+|\s+$', '', 'g'))
                WHEN 'SIP' THEN 'SIP' WHEN 'LUMPSUM' THEN 'Lumpsum' WHEN 'REDEMPTION' THEN 'Redemption'
                ELSE 'Unknown' END AS transaction_type,
           units, nav_at_transaction, batch_date
    FROM fund_txns
)
SELECT * FROM typed
WHERE investor_id IS NOT NULL AND investor_id <> '' AND scheme_code IS NOT NULL AND scheme_code <> ''
  AND transaction_date IS NOT NULL AND amount IS NOT NULL AND amount > 0
