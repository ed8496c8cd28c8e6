-- Market value text with '$', ',' and '.' deleted.
SELECT value, regexp_replace(value, '[$,.]', '', 'g') AS stripped FROM player_stats
