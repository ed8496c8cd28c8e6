-- Country texts equal to another after trimming surrounding white space.
WITH t AS (
  SELECT country, regexp_replace(country, '^\s+|\s+$', '', 'g') AS canonical, count(*) AS rows
  FROM player_stats WHERE country IS NOT NULL GROUP BY country
)
SELECT country, canonical, rows FROM t
WHERE canonical IN (SELECT canonical FROM t GROUP BY canonical HAVING count(*) > 1)
