-- Whole-table bounds of the scored ratings over rows with a clean name.
WITH kept AS (
  SELECT decode(player) AS player, country,
         coalesce(try(decode(club)), 'bytes:' || hex(club)) AS club, value,
         vision, finishing, long_shots, shot_power, curve, fk_acc, penalties, volleys, sprint_speed, acceleration
  FROM player_stats
  WHERE player IS NOT NULL AND try(decode(player)) IS NOT NULL AND NOT contains(decode(player), '�')
)
SELECT min(vision) AS min_vision, max(vision) AS max_vision,
       min(finishing) AS min_finishing, max(finishing) AS max_finishing,
       min(long_shots) AS min_long_shots, max(long_shots) AS max_long_shots,
       min(shot_power) AS min_shot_power, max(shot_power) AS max_shot_power,
       min(curve) AS min_curve, max(curve) AS max_curve,
       min(fk_acc) AS min_fk_acc, max(fk_acc) AS max_fk_acc,
       min(penalties) AS min_penalties, max(penalties) AS max_penalties,
       min(volleys) AS min_volleys, max(volleys) AS max_volleys,
       min(sprint_speed) AS min_sprint_speed, max(sprint_speed) AS max_sprint_speed,
       min(acceleration) AS min_acceleration, max(acceleration) AS max_acceleration
FROM kept
