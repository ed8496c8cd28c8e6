-- Pearson correlation of every pair of scored ratings over rows with a clean name.
WITH kept AS (
  SELECT decode(player) AS player, country,
         coalesce(try(decode(club)), 'bytes:' || hex(club)) AS club, value,
         vision, finishing, long_shots, shot_power, curve, fk_acc, penalties, volleys, sprint_speed, acceleration
  FROM player_stats
  WHERE player IS NOT NULL AND try(decode(player)) IS NOT NULL AND NOT contains(decode(player), '�')
)
SELECT 'finishing' AS rating_a, 'vision' AS rating_b, count(*) FILTER (WHERE finishing IS NOT NULL AND vision IS NOT NULL) AS pairs, CASE WHEN regr_sxx(vision, finishing) > 0 AND regr_syy(vision, finishing) > 0 THEN regr_sxy(vision, finishing) / sqrt(regr_sxx(vision, finishing) * regr_syy(vision, finishing)) END AS correlation FROM kept
UNION ALL
SELECT 'long_shots' AS rating_a, 'vision' AS rating_b, count(*) FILTER (WHERE long_shots IS NOT NULL AND vision IS NOT NULL) AS pairs, CASE WHEN regr_sxx(vision, long_shots) > 0 AND regr_syy(vision, long_shots) > 0 THEN regr_sxy(vision, long_shots) / sqrt(regr_sxx(vision, long_shots) * regr_syy(vision, long_shots)) END AS correlation FROM kept
UNION ALL
SELECT 'shot_power' AS rating_a, 'vision' AS rating_b, count(*) FILTER (WHERE shot_power IS NOT NULL AND vision IS NOT NULL) AS pairs, CASE WHEN regr_sxx(vision, shot_power) > 0 AND regr_syy(vision, shot_power) > 0 THEN regr_sxy(vision, shot_power) / sqrt(regr_sxx(vision, shot_power) * regr_syy(vision, shot_power)) END AS correlation FROM kept
UNION ALL
SELECT 'curve' AS rating_a, 'vision' AS rating_b, count(*) FILTER (WHERE curve IS NOT NULL AND vision IS NOT NULL) AS pairs, CASE WHEN regr_sxx(vision, curve) > 0 AND regr_syy(vision, curve) > 0 THEN regr_sxy(vision, curve) / sqrt(regr_sxx(vision, curve) * regr_syy(vision, curve)) END AS correlation FROM kept
UNION ALL
SELECT 'fk_acc' AS rating_a, 'vision' AS rating_b, count(*) FILTER (WHERE fk_acc IS NOT NULL AND vision IS NOT NULL) AS pairs, CASE WHEN regr_sxx(vision, fk_acc) > 0 AND regr_syy(vision, fk_acc) > 0 THEN regr_sxy(vision, fk_acc) / sqrt(regr_sxx(vision, fk_acc) * regr_syy(vision, fk_acc)) END AS correlation FROM kept
UNION ALL
SELECT 'penalties' AS rating_a, 'vision' AS rating_b, count(*) FILTER (WHERE penalties IS NOT NULL AND vision IS NOT NULL) AS pairs, CASE WHEN regr_sxx(vision, penalties) > 0 AND regr_syy(vision, penalties) > 0 THEN regr_sxy(vision, penalties) / sqrt(regr_sxx(vision, penalties) * regr_syy(vision, penalties)) END AS correlation FROM kept
UNION ALL
SELECT 'vision' AS rating_a, 'volleys' AS rating_b, count(*) FILTER (WHERE vision IS NOT NULL AND volleys IS NOT NULL) AS pairs, CASE WHEN regr_sxx(volleys, vision) > 0 AND regr_syy(volleys, vision) > 0 THEN regr_sxy(volleys, vision) / sqrt(regr_sxx(volleys, vision) * regr_syy(volleys, vision)) END AS correlation FROM kept
UNION ALL
SELECT 'sprint_speed' AS rating_a, 'vision' AS rating_b, count(*) FILTER (WHERE sprint_speed IS NOT NULL AND vision IS NOT NULL) AS pairs, CASE WHEN regr_sxx(vision, sprint_speed) > 0 AND regr_syy(vision, sprint_speed) > 0 THEN regr_sxy(vision, sprint_speed) / sqrt(regr_sxx(vision, sprint_speed) * regr_syy(vision, sprint_speed)) END AS correlation FROM kept
UNION ALL
SELECT 'acceleration' AS rating_a, 'vision' AS rating_b, count(*) FILTER (WHERE acceleration IS NOT NULL AND vision IS NOT NULL) AS pairs, CASE WHEN regr_sxx(vision, acceleration) > 0 AND regr_syy(vision, acceleration) > 0 THEN regr_sxy(vision, acceleration) / sqrt(regr_sxx(vision, acceleration) * regr_syy(vision, acceleration)) END AS correlation FROM kept
UNION ALL
SELECT 'finishing' AS rating_a, 'long_shots' AS rating_b, count(*) FILTER (WHERE finishing IS NOT NULL AND long_shots IS NOT NULL) AS pairs, CASE WHEN regr_sxx(long_shots, finishing) > 0 AND regr_syy(long_shots, finishing) > 0 THEN regr_sxy(long_shots, finishing) / sqrt(regr_sxx(long_shots, finishing) * regr_syy(long_shots, finishing)) END AS correlation FROM kept
UNION ALL
SELECT 'finishing' AS rating_a, 'shot_power' AS rating_b, count(*) FILTER (WHERE finishing IS NOT NULL AND shot_power IS NOT NULL) AS pairs, CASE WHEN regr_sxx(shot_power, finishing) > 0 AND regr_syy(shot_power, finishing) > 0 THEN regr_sxy(shot_power, finishing) / sqrt(regr_sxx(shot_power, finishing) * regr_syy(shot_power, finishing)) END AS correlation FROM kept
UNION ALL
SELECT 'curve' AS rating_a, 'finishing' AS rating_b, count(*) FILTER (WHERE curve IS NOT NULL AND finishing IS NOT NULL) AS pairs, CASE WHEN regr_sxx(finishing, curve) > 0 AND regr_syy(finishing, curve) > 0 THEN regr_sxy(finishing, curve) / sqrt(regr_sxx(finishing, curve) * regr_syy(finishing, curve)) END AS correlation FROM kept
UNION ALL
SELECT 'finishing' AS rating_a, 'fk_acc' AS rating_b, count(*) FILTER (WHERE finishing IS NOT NULL AND fk_acc IS NOT NULL) AS pairs, CASE WHEN regr_sxx(fk_acc, finishing) > 0 AND regr_syy(fk_acc, finishing) > 0 THEN regr_sxy(fk_acc, finishing) / sqrt(regr_sxx(fk_acc, finishing) * regr_syy(fk_acc, finishing)) END AS correlation FROM kept
UNION ALL
SELECT 'finishing' AS rating_a, 'penalties' AS rating_b, count(*) FILTER (WHERE finishing IS NOT NULL AND penalties IS NOT NULL) AS pairs, CASE WHEN regr_sxx(penalties, finishing) > 0 AND regr_syy(penalties, finishing) > 0 THEN regr_sxy(penalties, finishing) / sqrt(regr_sxx(penalties, finishing) * regr_syy(penalties, finishing)) END AS correlation FROM kept
UNION ALL
SELECT 'finishing' AS rating_a, 'volleys' AS rating_b, count(*) FILTER (WHERE finishing IS NOT NULL AND volleys IS NOT NULL) AS pairs, CASE WHEN regr_sxx(volleys, finishing) > 0 AND regr_syy(volleys, finishing) > 0 THEN regr_sxy(volleys, finishing) / sqrt(regr_sxx(volleys, finishing) * regr_syy(volleys, finishing)) END AS correlation FROM kept
UNION ALL
SELECT 'finishing' AS rating_a, 'sprint_speed' AS rating_b, count(*) FILTER (WHERE finishing IS NOT NULL AND sprint_speed IS NOT NULL) AS pairs, CASE WHEN regr_sxx(sprint_speed, finishing) > 0 AND regr_syy(sprint_speed, finishing) > 0 THEN regr_sxy(sprint_speed, finishing) / sqrt(regr_sxx(sprint_speed, finishing) * regr_syy(sprint_speed, finishing)) END AS correlation FROM kept
UNION ALL
SELECT 'acceleration' AS rating_a, 'finishing' AS rating_b, count(*) FILTER (WHERE acceleration IS NOT NULL AND finishing IS NOT NULL) AS pairs, CASE WHEN regr_sxx(finishing, acceleration) > 0 AND regr_syy(finishing, acceleration) > 0 THEN regr_sxy(finishing, acceleration) / sqrt(regr_sxx(finishing, acceleration) * regr_syy(finishing, acceleration)) END AS correlation FROM kept
UNION ALL
SELECT 'long_shots' AS rating_a, 'shot_power' AS rating_b, count(*) FILTER (WHERE long_shots IS NOT NULL AND shot_power IS NOT NULL) AS pairs, CASE WHEN regr_sxx(shot_power, long_shots) > 0 AND regr_syy(shot_power, long_shots) > 0 THEN regr_sxy(shot_power, long_shots) / sqrt(regr_sxx(shot_power, long_shots) * regr_syy(shot_power, long_shots)) END AS correlation FROM kept
UNION ALL
SELECT 'curve' AS rating_a, 'long_shots' AS rating_b, count(*) FILTER (WHERE curve IS NOT NULL AND long_shots IS NOT NULL) AS pairs, CASE WHEN regr_sxx(long_shots, curve) > 0 AND regr_syy(long_shots, curve) > 0 THEN regr_sxy(long_shots, curve) / sqrt(regr_sxx(long_shots, curve) * regr_syy(long_shots, curve)) END AS correlation FROM kept
UNION ALL
SELECT 'fk_acc' AS rating_a, 'long_shots' AS rating_b, count(*) FILTER (WHERE fk_acc IS NOT NULL AND long_shots IS NOT NULL) AS pairs, CASE WHEN regr_sxx(long_shots, fk_acc) > 0 AND regr_syy(long_shots, fk_acc) > 0 THEN regr_sxy(long_shots, fk_acc) / sqrt(regr_sxx(long_shots, fk_acc) * regr_syy(long_shots, fk_acc)) END AS correlation FROM kept
UNION ALL
SELECT 'long_shots' AS rating_a, 'penalties' AS rating_b, count(*) FILTER (WHERE long_shots IS NOT NULL AND penalties IS NOT NULL) AS pairs, CASE WHEN regr_sxx(penalties, long_shots) > 0 AND regr_syy(penalties, long_shots) > 0 THEN regr_sxy(penalties, long_shots) / sqrt(regr_sxx(penalties, long_shots) * regr_syy(penalties, long_shots)) END AS correlation FROM kept
UNION ALL
SELECT 'long_shots' AS rating_a, 'volleys' AS rating_b, count(*) FILTER (WHERE long_shots IS NOT NULL AND volleys IS NOT NULL) AS pairs, CASE WHEN regr_sxx(volleys, long_shots) > 0 AND regr_syy(volleys, long_shots) > 0 THEN regr_sxy(volleys, long_shots) / sqrt(regr_sxx(volleys, long_shots) * regr_syy(volleys, long_shots)) END AS correlation FROM kept
UNION ALL
SELECT 'long_shots' AS rating_a, 'sprint_speed' AS rating_b, count(*) FILTER (WHERE long_shots IS NOT NULL AND sprint_speed IS NOT NULL) AS pairs, CASE WHEN regr_sxx(sprint_speed, long_shots) > 0 AND regr_syy(sprint_speed, long_shots) > 0 THEN regr_sxy(sprint_speed, long_shots) / sqrt(regr_sxx(sprint_speed, long_shots) * regr_syy(sprint_speed, long_shots)) END AS correlation FROM kept
UNION ALL
SELECT 'acceleration' AS rating_a, 'long_shots' AS rating_b, count(*) FILTER (WHERE acceleration IS NOT NULL AND long_shots IS NOT NULL) AS pairs, CASE WHEN regr_sxx(long_shots, acceleration) > 0 AND regr_syy(long_shots, acceleration) > 0 THEN regr_sxy(long_shots, acceleration) / sqrt(regr_sxx(long_shots, acceleration) * regr_syy(long_shots, acceleration)) END AS correlation FROM kept
UNION ALL
SELECT 'curve' AS rating_a, 'shot_power' AS rating_b, count(*) FILTER (WHERE curve IS NOT NULL AND shot_power IS NOT NULL) AS pairs, CASE WHEN regr_sxx(shot_power, curve) > 0 AND regr_syy(shot_power, curve) > 0 THEN regr_sxy(shot_power, curve) / sqrt(regr_sxx(shot_power, curve) * regr_syy(shot_power, curve)) END AS correlation FROM kept
UNION ALL
SELECT 'fk_acc' AS rating_a, 'shot_power' AS rating_b, count(*) FILTER (WHERE fk_acc IS NOT NULL AND shot_power IS NOT NULL) AS pairs, CASE WHEN regr_sxx(shot_power, fk_acc) > 0 AND regr_syy(shot_power, fk_acc) > 0 THEN regr_sxy(shot_power, fk_acc) / sqrt(regr_sxx(shot_power, fk_acc) * regr_syy(shot_power, fk_acc)) END AS correlation FROM kept
UNION ALL
SELECT 'penalties' AS rating_a, 'shot_power' AS rating_b, count(*) FILTER (WHERE penalties IS NOT NULL AND shot_power IS NOT NULL) AS pairs, CASE WHEN regr_sxx(shot_power, penalties) > 0 AND regr_syy(shot_power, penalties) > 0 THEN regr_sxy(shot_power, penalties) / sqrt(regr_sxx(shot_power, penalties) * regr_syy(shot_power, penalties)) END AS correlation FROM kept
UNION ALL
SELECT 'shot_power' AS rating_a, 'volleys' AS rating_b, count(*) FILTER (WHERE shot_power IS NOT NULL AND volleys IS NOT NULL) AS pairs, CASE WHEN regr_sxx(volleys, shot_power) > 0 AND regr_syy(volleys, shot_power) > 0 THEN regr_sxy(volleys, shot_power) / sqrt(regr_sxx(volleys, shot_power) * regr_syy(volleys, shot_power)) END AS correlation FROM kept
UNION ALL
SELECT 'shot_power' AS rating_a, 'sprint_speed' AS rating_b, count(*) FILTER (WHERE shot_power IS NOT NULL AND sprint_speed IS NOT NULL) AS pairs, CASE WHEN regr_sxx(sprint_speed, shot_power) > 0 AND regr_syy(sprint_speed, shot_power) > 0 THEN regr_sxy(sprint_speed, shot_power) / sqrt(regr_sxx(sprint_speed, shot_power) * regr_syy(sprint_speed, shot_power)) END AS correlation FROM kept
UNION ALL
SELECT 'acceleration' AS rating_a, 'shot_power' AS rating_b, count(*) FILTER (WHERE acceleration IS NOT NULL AND shot_power IS NOT NULL) AS pairs, CASE WHEN regr_sxx(shot_power, acceleration) > 0 AND regr_syy(shot_power, acceleration) > 0 THEN regr_sxy(shot_power, acceleration) / sqrt(regr_sxx(shot_power, acceleration) * regr_syy(shot_power, acceleration)) END AS correlation FROM kept
UNION ALL
SELECT 'curve' AS rating_a, 'fk_acc' AS rating_b, count(*) FILTER (WHERE curve IS NOT NULL AND fk_acc IS NOT NULL) AS pairs, CASE WHEN regr_sxx(fk_acc, curve) > 0 AND regr_syy(fk_acc, curve) > 0 THEN regr_sxy(fk_acc, curve) / sqrt(regr_sxx(fk_acc, curve) * regr_syy(fk_acc, curve)) END AS correlation FROM kept
UNION ALL
SELECT 'curve' AS rating_a, 'penalties' AS rating_b, count(*) FILTER (WHERE curve IS NOT NULL AND penalties IS NOT NULL) AS pairs, CASE WHEN regr_sxx(penalties, curve) > 0 AND regr_syy(penalties, curve) > 0 THEN regr_sxy(penalties, curve) / sqrt(regr_sxx(penalties, curve) * regr_syy(penalties, curve)) END AS correlation FROM kept
UNION ALL
SELECT 'curve' AS rating_a, 'volleys' AS rating_b, count(*) FILTER (WHERE curve IS NOT NULL AND volleys IS NOT NULL) AS pairs, CASE WHEN regr_sxx(volleys, curve) > 0 AND regr_syy(volleys, curve) > 0 THEN regr_sxy(volleys, curve) / sqrt(regr_sxx(volleys, curve) * regr_syy(volleys, curve)) END AS correlation FROM kept
UNION ALL
SELECT 'curve' AS rating_a, 'sprint_speed' AS rating_b, count(*) FILTER (WHERE curve IS NOT NULL AND sprint_speed IS NOT NULL) AS pairs, CASE WHEN regr_sxx(sprint_speed, curve) > 0 AND regr_syy(sprint_speed, curve) > 0 THEN regr_sxy(sprint_speed, curve) / sqrt(regr_sxx(sprint_speed, curve) * regr_syy(sprint_speed, curve)) END AS correlation FROM kept
UNION ALL
SELECT 'acceleration' AS rating_a, 'curve' AS rating_b, count(*) FILTER (WHERE acceleration IS NOT NULL AND curve IS NOT NULL) AS pairs, CASE WHEN regr_sxx(curve, acceleration) > 0 AND regr_syy(curve, acceleration) > 0 THEN regr_sxy(curve, acceleration) / sqrt(regr_sxx(curve, acceleration) * regr_syy(curve, acceleration)) END AS correlation FROM kept
UNION ALL
SELECT 'fk_acc' AS rating_a, 'penalties' AS rating_b, count(*) FILTER (WHERE fk_acc IS NOT NULL AND penalties IS NOT NULL) AS pairs, CASE WHEN regr_sxx(penalties, fk_acc) > 0 AND regr_syy(penalties, fk_acc) > 0 THEN regr_sxy(penalties, fk_acc) / sqrt(regr_sxx(penalties, fk_acc) * regr_syy(penalties, fk_acc)) END AS correlation FROM kept
UNION ALL
SELECT 'fk_acc' AS rating_a, 'volleys' AS rating_b, count(*) FILTER (WHERE fk_acc IS NOT NULL AND volleys IS NOT NULL) AS pairs, CASE WHEN regr_sxx(volleys, fk_acc) > 0 AND regr_syy(volleys, fk_acc) > 0 THEN regr_sxy(volleys, fk_acc) / sqrt(regr_sxx(volleys, fk_acc) * regr_syy(volleys, fk_acc)) END AS correlation FROM kept
UNION ALL
SELECT 'fk_acc' AS rating_a, 'sprint_speed' AS rating_b, count(*) FILTER (WHERE fk_acc IS NOT NULL AND sprint_speed IS NOT NULL) AS pairs, CASE WHEN regr_sxx(sprint_speed, fk_acc) > 0 AND regr_syy(sprint_speed, fk_acc) > 0 THEN regr_sxy(sprint_speed, fk_acc) / sqrt(regr_sxx(sprint_speed, fk_acc) * regr_syy(sprint_speed, fk_acc)) END AS correlation FROM kept
UNION ALL
SELECT 'acceleration' AS rating_a, 'fk_acc' AS rating_b, count(*) FILTER (WHERE acceleration IS NOT NULL AND fk_acc IS NOT NULL) AS pairs, CASE WHEN regr_sxx(fk_acc, acceleration) > 0 AND regr_syy(fk_acc, acceleration) > 0 THEN regr_sxy(fk_acc, acceleration) / sqrt(regr_sxx(fk_acc, acceleration) * regr_syy(fk_acc, acceleration)) END AS correlation FROM kept
UNION ALL
SELECT 'penalties' AS rating_a, 'volleys' AS rating_b, count(*) FILTER (WHERE penalties IS NOT NULL AND volleys IS NOT NULL) AS pairs, CASE WHEN regr_sxx(volleys, penalties) > 0 AND regr_syy(volleys, penalties) > 0 THEN regr_sxy(volleys, penalties) / sqrt(regr_sxx(volleys, penalties) * regr_syy(volleys, penalties)) END AS correlation FROM kept
UNION ALL
SELECT 'penalties' AS rating_a, 'sprint_speed' AS rating_b, count(*) FILTER (WHERE penalties IS NOT NULL AND sprint_speed IS NOT NULL) AS pairs, CASE WHEN regr_sxx(sprint_speed, penalties) > 0 AND regr_syy(sprint_speed, penalties) > 0 THEN regr_sxy(sprint_speed, penalties) / sqrt(regr_sxx(sprint_speed, penalties) * regr_syy(sprint_speed, penalties)) END AS correlation FROM kept
UNION ALL
SELECT 'acceleration' AS rating_a, 'penalties' AS rating_b, count(*) FILTER (WHERE acceleration IS NOT NULL AND penalties IS NOT NULL) AS pairs, CASE WHEN regr_sxx(penalties, acceleration) > 0 AND regr_syy(penalties, acceleration) > 0 THEN regr_sxy(penalties, acceleration) / sqrt(regr_sxx(penalties, acceleration) * regr_syy(penalties, acceleration)) END AS correlation FROM kept
UNION ALL
SELECT 'sprint_speed' AS rating_a, 'volleys' AS rating_b, count(*) FILTER (WHERE sprint_speed IS NOT NULL AND volleys IS NOT NULL) AS pairs, CASE WHEN regr_sxx(volleys, sprint_speed) > 0 AND regr_syy(volleys, sprint_speed) > 0 THEN regr_sxy(volleys, sprint_speed) / sqrt(regr_sxx(volleys, sprint_speed) * regr_syy(volleys, sprint_speed)) END AS correlation FROM kept
UNION ALL
SELECT 'acceleration' AS rating_a, 'volleys' AS rating_b, count(*) FILTER (WHERE acceleration IS NOT NULL AND volleys IS NOT NULL) AS pairs, CASE WHEN regr_sxx(volleys, acceleration) > 0 AND regr_syy(volleys, acceleration) > 0 THEN regr_sxy(volleys, acceleration) / sqrt(regr_sxx(volleys, acceleration) * regr_syy(volleys, acceleration)) END AS correlation FROM kept
UNION ALL
SELECT 'acceleration' AS rating_a, 'sprint_speed' AS rating_b, count(*) FILTER (WHERE acceleration IS NOT NULL AND sprint_speed IS NOT NULL) AS pairs, CASE WHEN regr_sxx(sprint_speed, acceleration) > 0 AND regr_syy(sprint_speed, acceleration) > 0 THEN regr_sxy(sprint_speed, acceleration) / sqrt(regr_sxx(sprint_speed, acceleration) * regr_syy(sprint_speed, acceleration)) END AS correlation FROM kept
