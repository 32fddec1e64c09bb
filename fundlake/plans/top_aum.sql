-- The ten largest funds by AUM and the total of those ten.
WITH top AS (
    SELECT CAST(row_number() OVER (ORDER BY aum_inr DESC, scheme_code) AS INTEGER) AS rank_pos,
           scheme_code, fund_name, aum_inr
    FROM fund_aum ORDER BY aum_inr DESC, scheme_code LIMIT 10
)
SELECT *, CAST(sum(aum_inr) OVER () AS DECIMAL(38, 4)) AS top_total FROM top
