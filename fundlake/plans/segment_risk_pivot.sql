-- Investor counts by segment and risk profile, zero-filled.
SELECT investor_segment,
       count(*) FILTER (WHERE risk_profile = 'Conservative') AS Conservative,
       count(*) FILTER (WHERE risk_profile = 'Moderate') AS Moderate,
       count(*) FILTER (WHERE risk_profile = 'Aggressive') AS Aggressive,
       count(*) FILTER (WHERE risk_profile IS NULL) AS no_profile
FROM investor_segmentation GROUP BY investor_segment
