-- Market value text read as a number after deleting '$', ',' and '.'.
SELECT value, CAST(regexp_replace(value, '[$,.]', '', 'g') AS DOUBLE) AS amount FROM player_stats
