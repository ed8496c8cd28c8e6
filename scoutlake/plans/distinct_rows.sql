-- Distinct raw rows over all columns.
SELECT DISTINCT * FROM player_stats
