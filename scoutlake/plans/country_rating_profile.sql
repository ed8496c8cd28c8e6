-- Per country: kept rows and mean raw scored ratings.
WITH kept AS (
  SELECT decode(player) AS player, country,
         coalesce(try(decode(club)), 'bytes:' || hex(club)) AS club, value,
         vision, finishing, long_shots, shot_power, curve, fk_acc, penalties, volleys, sprint_speed, acceleration
  FROM player_stats
  WHERE player IS NOT NULL AND try(decode(player)) IS NOT NULL AND NOT contains(decode(player), '�')
)
SELECT country, count(*) AS entries,
       avg(vision) AS mean_vision,
       avg(finishing) AS mean_finishing,
       avg(long_shots) AS mean_long_shots,
       avg(shot_power) AS mean_shot_power,
       avg(curve) AS mean_curve,
       avg(fk_acc) AS mean_fk_acc,
       avg(penalties) AS mean_penalties,
       avg(volleys) AS mean_volleys,
       avg(sprint_speed) AS mean_sprint_speed,
       avg(acceleration) AS mean_acceleration
FROM kept GROUP BY country
