-- Rows per country text, every row counted.
SELECT country, count(*) AS players FROM player_stats GROUP BY country
