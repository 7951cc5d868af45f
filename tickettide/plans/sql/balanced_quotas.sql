-- Each label's 150 rows shared over its families by ordinal, earlier families taking the remainder.
SELECT category, family,
       (150 // count(*) OVER (PARTITION BY category)
        + CASE WHEN row_number() OVER (PARTITION BY category ORDER BY ordinal)
                    <= 150 % count(*) OVER (PARTITION BY category) THEN 1 ELSE 0 END)::INTEGER AS quota
FROM templates
