-- Country value report over the raw player table: names decoded, garbled or
-- missing names dropped, whole-table bounds over the kept rows, weighted score,
-- deduplicated entries, per-country means ordered by mean ratio.
WITH kept AS (
  SELECT decode(player) AS player, country,
         coalesce(try(decode(club)), 'bytes:' || hex(club)) AS club, value,
         vision, finishing, long_shots, shot_power, curve, fk_acc, penalties, volleys, sprint_speed, acceleration
  FROM player_stats
  WHERE player IS NOT NULL AND try(decode(player)) IS NOT NULL AND NOT contains(decode(player), '�')
), b AS (
  SELECT min(vision) AS lo1, max(vision) AS hi1, min(finishing) AS lo2, max(finishing) AS hi2,
         min(long_shots) AS lo3, max(long_shots) AS hi3, min(shot_power) AS lo4, max(shot_power) AS hi4,
         min(curve) AS lo5, max(curve) AS hi5, min(fk_acc) AS lo6, max(fk_acc) AS hi6,
         min(penalties) AS lo7, max(penalties) AS hi7, min(volleys) AS lo8, max(volleys) AS hi8,
         min(sprint_speed) AS lo9, max(sprint_speed) AS hi9, min(acceleration) AS lo10, max(acceleration) AS hi10
  FROM kept
), scored AS (
  SELECT player, country, club,
         CAST(regexp_replace(value, '[$,.]', '', 'g') AS DOUBLE) AS value,
         1.0::DOUBLE * ((vision - lo1)::DOUBLE / (hi1 - lo1))
         + 1.5::DOUBLE * ((finishing - lo2)::DOUBLE / (hi2 - lo2))
         + 1.0::DOUBLE * ((long_shots - lo3)::DOUBLE / (hi3 - lo3))
         + 1.5::DOUBLE * ((shot_power - lo4)::DOUBLE / (hi4 - lo4))
         + 1.0::DOUBLE * ((curve - lo5)::DOUBLE / (hi5 - lo5))
         + 1.0::DOUBLE * ((fk_acc - lo6)::DOUBLE / (hi6 - lo6))
         + 1.0::DOUBLE * ((penalties - lo7)::DOUBLE / (hi7 - lo7))
         + 1.0::DOUBLE * ((volleys - lo8)::DOUBLE / (hi8 - lo8))
         + 1.0::DOUBLE * ((sprint_speed - lo9)::DOUBLE / (hi9 - lo9))
         + 1.0::DOUBLE * ((acceleration - lo10)::DOUBLE / (hi10 - lo10)) AS composite_score
  FROM kept CROSS JOIN b
), entries AS (
  SELECT DISTINCT player, country, club, value, composite_score, value / composite_score AS value_to_performance_ratio
  FROM scored
)
SELECT country, avg(composite_score) AS avg_composite_score,
       avg(value_to_performance_ratio) AS avg_value_to_performance_ratio
FROM entries
GROUP BY country
ORDER BY avg_value_to_performance_ratio DESC NULLS LAST
