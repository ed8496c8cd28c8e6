-- Per rating column: extremes, NULLs and values outside 1..99.
SELECT 'ball_control' AS column_name, min(ball_control) AS min_value, max(ball_control) AS max_value, count(*) FILTER (WHERE ball_control IS NULL) AS nulls, count(*) FILTER (WHERE ball_control < 1 OR ball_control > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'dribbling' AS column_name, min(dribbling) AS min_value, max(dribbling) AS max_value, count(*) FILTER (WHERE dribbling IS NULL) AS nulls, count(*) FILTER (WHERE dribbling < 1 OR dribbling > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'marking' AS column_name, min(marking) AS min_value, max(marking) AS max_value, count(*) FILTER (WHERE marking IS NULL) AS nulls, count(*) FILTER (WHERE marking < 1 OR marking > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'slide_tackle' AS column_name, min(slide_tackle) AS min_value, max(slide_tackle) AS max_value, count(*) FILTER (WHERE slide_tackle IS NULL) AS nulls, count(*) FILTER (WHERE slide_tackle < 1 OR slide_tackle > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'stand_tackle' AS column_name, min(stand_tackle) AS min_value, max(stand_tackle) AS max_value, count(*) FILTER (WHERE stand_tackle IS NULL) AS nulls, count(*) FILTER (WHERE stand_tackle < 1 OR stand_tackle > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'aggression' AS column_name, min(aggression) AS min_value, max(aggression) AS max_value, count(*) FILTER (WHERE aggression IS NULL) AS nulls, count(*) FILTER (WHERE aggression < 1 OR aggression > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'reactions' AS column_name, min(reactions) AS min_value, max(reactions) AS max_value, count(*) FILTER (WHERE reactions IS NULL) AS nulls, count(*) FILTER (WHERE reactions < 1 OR reactions > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'att_position' AS column_name, min(att_position) AS min_value, max(att_position) AS max_value, count(*) FILTER (WHERE att_position IS NULL) AS nulls, count(*) FILTER (WHERE att_position < 1 OR att_position > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'interceptions' AS column_name, min(interceptions) AS min_value, max(interceptions) AS max_value, count(*) FILTER (WHERE interceptions IS NULL) AS nulls, count(*) FILTER (WHERE interceptions < 1 OR interceptions > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'vision' AS column_name, min(vision) AS min_value, max(vision) AS max_value, count(*) FILTER (WHERE vision IS NULL) AS nulls, count(*) FILTER (WHERE vision < 1 OR vision > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'composure' AS column_name, min(composure) AS min_value, max(composure) AS max_value, count(*) FILTER (WHERE composure IS NULL) AS nulls, count(*) FILTER (WHERE composure < 1 OR composure > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'crossing' AS column_name, min(crossing) AS min_value, max(crossing) AS max_value, count(*) FILTER (WHERE crossing IS NULL) AS nulls, count(*) FILTER (WHERE crossing < 1 OR crossing > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'short_pass' AS column_name, min(short_pass) AS min_value, max(short_pass) AS max_value, count(*) FILTER (WHERE short_pass IS NULL) AS nulls, count(*) FILTER (WHERE short_pass < 1 OR short_pass > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'long_pass' AS column_name, min(long_pass) AS min_value, max(long_pass) AS max_value, count(*) FILTER (WHERE long_pass IS NULL) AS nulls, count(*) FILTER (WHERE long_pass < 1 OR long_pass > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'acceleration' AS column_name, min(acceleration) AS min_value, max(acceleration) AS max_value, count(*) FILTER (WHERE acceleration IS NULL) AS nulls, count(*) FILTER (WHERE acceleration < 1 OR acceleration > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'stamina' AS column_name, min(stamina) AS min_value, max(stamina) AS max_value, count(*) FILTER (WHERE stamina IS NULL) AS nulls, count(*) FILTER (WHERE stamina < 1 OR stamina > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'strength' AS column_name, min(strength) AS min_value, max(strength) AS max_value, count(*) FILTER (WHERE strength IS NULL) AS nulls, count(*) FILTER (WHERE strength < 1 OR strength > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'balance' AS column_name, min(balance) AS min_value, max(balance) AS max_value, count(*) FILTER (WHERE balance IS NULL) AS nulls, count(*) FILTER (WHERE balance < 1 OR balance > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'sprint_speed' AS column_name, min(sprint_speed) AS min_value, max(sprint_speed) AS max_value, count(*) FILTER (WHERE sprint_speed IS NULL) AS nulls, count(*) FILTER (WHERE sprint_speed < 1 OR sprint_speed > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'agility' AS column_name, min(agility) AS min_value, max(agility) AS max_value, count(*) FILTER (WHERE agility IS NULL) AS nulls, count(*) FILTER (WHERE agility < 1 OR agility > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'jumping' AS column_name, min(jumping) AS min_value, max(jumping) AS max_value, count(*) FILTER (WHERE jumping IS NULL) AS nulls, count(*) FILTER (WHERE jumping < 1 OR jumping > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'heading' AS column_name, min(heading) AS min_value, max(heading) AS max_value, count(*) FILTER (WHERE heading IS NULL) AS nulls, count(*) FILTER (WHERE heading < 1 OR heading > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'shot_power' AS column_name, min(shot_power) AS min_value, max(shot_power) AS max_value, count(*) FILTER (WHERE shot_power IS NULL) AS nulls, count(*) FILTER (WHERE shot_power < 1 OR shot_power > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'finishing' AS column_name, min(finishing) AS min_value, max(finishing) AS max_value, count(*) FILTER (WHERE finishing IS NULL) AS nulls, count(*) FILTER (WHERE finishing < 1 OR finishing > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'long_shots' AS column_name, min(long_shots) AS min_value, max(long_shots) AS max_value, count(*) FILTER (WHERE long_shots IS NULL) AS nulls, count(*) FILTER (WHERE long_shots < 1 OR long_shots > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'curve' AS column_name, min(curve) AS min_value, max(curve) AS max_value, count(*) FILTER (WHERE curve IS NULL) AS nulls, count(*) FILTER (WHERE curve < 1 OR curve > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'fk_acc' AS column_name, min(fk_acc) AS min_value, max(fk_acc) AS max_value, count(*) FILTER (WHERE fk_acc IS NULL) AS nulls, count(*) FILTER (WHERE fk_acc < 1 OR fk_acc > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'penalties' AS column_name, min(penalties) AS min_value, max(penalties) AS max_value, count(*) FILTER (WHERE penalties IS NULL) AS nulls, count(*) FILTER (WHERE penalties < 1 OR penalties > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'volleys' AS column_name, min(volleys) AS min_value, max(volleys) AS max_value, count(*) FILTER (WHERE volleys IS NULL) AS nulls, count(*) FILTER (WHERE volleys < 1 OR volleys > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'gk_positioning' AS column_name, min(gk_positioning) AS min_value, max(gk_positioning) AS max_value, count(*) FILTER (WHERE gk_positioning IS NULL) AS nulls, count(*) FILTER (WHERE gk_positioning < 1 OR gk_positioning > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'gk_diving' AS column_name, min(gk_diving) AS min_value, max(gk_diving) AS max_value, count(*) FILTER (WHERE gk_diving IS NULL) AS nulls, count(*) FILTER (WHERE gk_diving < 1 OR gk_diving > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'gk_handling' AS column_name, min(gk_handling) AS min_value, max(gk_handling) AS max_value, count(*) FILTER (WHERE gk_handling IS NULL) AS nulls, count(*) FILTER (WHERE gk_handling < 1 OR gk_handling > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'gk_kicking' AS column_name, min(gk_kicking) AS min_value, max(gk_kicking) AS max_value, count(*) FILTER (WHERE gk_kicking IS NULL) AS nulls, count(*) FILTER (WHERE gk_kicking < 1 OR gk_kicking > 99) AS out_of_range FROM player_stats
UNION ALL
SELECT 'gk_reflexes' AS column_name, min(gk_reflexes) AS min_value, max(gk_reflexes) AS max_value, count(*) FILTER (WHERE gk_reflexes IS NULL) AS nulls, count(*) FILTER (WHERE gk_reflexes < 1 OR gk_reflexes > 99) AS out_of_range FROM player_stats
