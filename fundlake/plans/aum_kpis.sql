-- Total AUM, its Indian-unit label and the number of funds with units held.
WITH t AS (SELECT CAST(coalesce(sum(aum_inr), 0) AS DECIMAL(38, 4)) AS total FROM fund_aum)
SELECT total AS total_aum,
       CASE WHEN total >= 10000000 THEN '₹' || CAST(CAST(round(total / 10000000, 2) AS DECIMAL(38, 2)) AS VARCHAR) || ' Cr'
            WHEN total >= 100000 THEN '₹' || CAST(CAST(round(total / 100000, 2) AS DECIMAL(38, 2)) AS VARCHAR) || ' L'
            ELSE '₹' || format('{:,}', CAST(round(total, 0) AS BIGINT)) END AS total_aum_formatted,
       (SELECT count(DISTINCT scheme_code) FROM fact_sip WHERE current_units_held > 0) AS active_funds_count
FROM t
