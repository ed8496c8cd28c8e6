-- Groups of raw rows equal in every column but age that hold two or more age values.
SELECT player, country, club, value,
       list_sort(list_distinct(list(age) FILTER (WHERE age IS NOT NULL))) AS ages,
       count(*) AS rows
FROM player_stats
GROUP BY player, country, club, value, height, weight, ball_control, dribbling, marking, slide_tackle, stand_tackle, aggression, reactions, att_position, interceptions, vision, composure, crossing, short_pass, long_pass, acceleration, stamina, strength, balance, sprint_speed, agility, jumping, heading, shot_power, finishing, long_shots, curve, fk_acc, penalties, volleys, gk_positioning, gk_diving, gk_handling, gk_kicking, gk_reflexes
HAVING count(DISTINCT age) + max(CASE WHEN age IS NULL THEN 1 ELSE 0 END) >= 2
