-- Dense rank of each feed scheme's 3-year CAGR within its sub-category.
SELECT m.scheme_code, f.sub_category, m.cagr_3y,
       CAST(dense_rank() OVER (PARTITION BY f.sub_category ORDER BY m.cagr_3y DESC) AS INTEGER) AS rank_in_category
FROM feed_fund_metrics m JOIN dim_fund f USING (scheme_code)
WHERE m.cagr_3y IS NOT NULL AND f.sub_category IS NOT NULL
