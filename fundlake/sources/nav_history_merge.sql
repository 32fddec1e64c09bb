-- One row per trimmed scheme code and date: the row of the greatest (chunk_id, row_pos).
SELECT regexp_replace(scheme_code, '^\s+|\s+$', '', 'g') AS scheme_code, date,
       arg_max(nav, (chunk_id, row_pos)) AS nav,
       arg_max(regexp_replace(scheme_name, '^\s+|\s+$', '', 'g'), (chunk_id, row_pos)) AS scheme_name,
       arg_max(regexp_replace(amc, '^\s+|\s+$', '', 'g'), (chunk_id, row_pos)) AS amc,
       arg_max(regexp_replace(scheme_type, '^\s+|\s+$', '', 'g'), (chunk_id, row_pos)) AS scheme_type,
       arg_max(isin_div_payout, (chunk_id, row_pos)) AS isin_div_payout,
       arg_max(isin_div_reinvestment, (chunk_id, row_pos)) AS isin_div_reinvestment,
       arg_max(fetch_timestamp, (chunk_id, row_pos)) AS fetch_timestamp
FROM feed_nav
GROUP BY 1, 2
