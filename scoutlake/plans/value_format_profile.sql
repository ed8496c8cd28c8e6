-- Rows per market value format class; the cents check comes first.
SELECT CASE
         WHEN value IS NULL THEN 'null'
         WHEN regexp_matches(value, '[.,][0-9]{2}$') THEN 'cents'
         WHEN regexp_full_match(value, '\$[0-9]{1,3}(\.[0-9]{3})+') THEN 'dot_grouped'
         WHEN regexp_full_match(value, '\$[0-9]{1,3}(,[0-9]{3})+') THEN 'comma_grouped'
         WHEN regexp_full_match(value, '\$[0-9]+') THEN 'plain'
         ELSE 'other' END AS format,
       count(*) AS rows
FROM player_stats GROUP BY 1
