-- Per column: table rows, NULLs and empty values.
SELECT 'player' AS column_name, count(*) AS rows, count(*) FILTER (WHERE player IS NULL) AS nulls, count(*) FILTER (WHERE octet_length(player) = 0) AS empties FROM player_stats
UNION ALL
SELECT 'country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE country IS NULL) AS nulls, count(*) FILTER (WHERE length(country) = 0) AS empties FROM player_stats
UNION ALL
SELECT 'club' AS column_name, count(*) AS rows, count(*) FILTER (WHERE club IS NULL) AS nulls, count(*) FILTER (WHERE octet_length(club) = 0) AS empties FROM player_stats
UNION ALL
SELECT 'value' AS column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls, count(*) FILTER (WHERE length(value) = 0) AS empties FROM player_stats
UNION ALL
SELECT 'height' AS column_name, count(*) AS rows, count(*) FILTER (WHERE height IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'weight' AS column_name, count(*) AS rows, count(*) FILTER (WHERE weight IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'age' AS column_name, count(*) AS rows, count(*) FILTER (WHERE age IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'ball_control' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ball_control IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'dribbling' AS column_name, count(*) AS rows, count(*) FILTER (WHERE dribbling IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'marking' AS column_name, count(*) AS rows, count(*) FILTER (WHERE marking IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'slide_tackle' AS column_name, count(*) AS rows, count(*) FILTER (WHERE slide_tackle IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'stand_tackle' AS column_name, count(*) AS rows, count(*) FILTER (WHERE stand_tackle IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'aggression' AS column_name, count(*) AS rows, count(*) FILTER (WHERE aggression IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'reactions' AS column_name, count(*) AS rows, count(*) FILTER (WHERE reactions IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'att_position' AS column_name, count(*) AS rows, count(*) FILTER (WHERE att_position IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'interceptions' AS column_name, count(*) AS rows, count(*) FILTER (WHERE interceptions IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'vision' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vision IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'composure' AS column_name, count(*) AS rows, count(*) FILTER (WHERE composure IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'crossing' AS column_name, count(*) AS rows, count(*) FILTER (WHERE crossing IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'short_pass' AS column_name, count(*) AS rows, count(*) FILTER (WHERE short_pass IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'long_pass' AS column_name, count(*) AS rows, count(*) FILTER (WHERE long_pass IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'acceleration' AS column_name, count(*) AS rows, count(*) FILTER (WHERE acceleration IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'stamina' AS column_name, count(*) AS rows, count(*) FILTER (WHERE stamina IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'strength' AS column_name, count(*) AS rows, count(*) FILTER (WHERE strength IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'balance' AS column_name, count(*) AS rows, count(*) FILTER (WHERE balance IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'sprint_speed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sprint_speed IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'agility' AS column_name, count(*) AS rows, count(*) FILTER (WHERE agility IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'jumping' AS column_name, count(*) AS rows, count(*) FILTER (WHERE jumping IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'heading' AS column_name, count(*) AS rows, count(*) FILTER (WHERE heading IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'shot_power' AS column_name, count(*) AS rows, count(*) FILTER (WHERE shot_power IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'finishing' AS column_name, count(*) AS rows, count(*) FILTER (WHERE finishing IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'long_shots' AS column_name, count(*) AS rows, count(*) FILTER (WHERE long_shots IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'curve' AS column_name, count(*) AS rows, count(*) FILTER (WHERE curve IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'fk_acc' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fk_acc IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'penalties' AS column_name, count(*) AS rows, count(*) FILTER (WHERE penalties IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'volleys' AS column_name, count(*) AS rows, count(*) FILTER (WHERE volleys IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'gk_positioning' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gk_positioning IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'gk_diving' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gk_diving IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'gk_handling' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gk_handling IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'gk_kicking' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gk_kicking IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
UNION ALL
SELECT 'gk_reflexes' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gk_reflexes IS NULL) AS nulls, CAST(0 AS BIGINT) AS empties FROM player_stats
