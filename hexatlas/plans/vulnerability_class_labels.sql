-- Every tract with its right-closed vulnerability quartile class.
SELECT fips, rpl_themes,
       CASE WHEN rpl_themes > 0 AND rpl_themes <= 0.25 THEN 'Q1-Lowest'
            WHEN rpl_themes > 0.25 AND rpl_themes <= 0.5 THEN 'Q2-Low'
            WHEN rpl_themes > 0.5 AND rpl_themes <= 0.75 THEN 'Q3-Medium'
            WHEN rpl_themes > 0.75 AND rpl_themes <= 1 THEN 'Q4-High' END AS vulnerability
FROM tract_scores
