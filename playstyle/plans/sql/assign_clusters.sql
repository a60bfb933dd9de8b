-- Cohort kda3 points labelled with the nearest centre of stored model kda3_k4 (ties to the lowest cluster).
WITH cohort AS (
  SELECT sid, games FROM player_docs
  WHERE updateAt = 1570936560 AND games IS NOT NULL AND rank IS NOT NULL AND rank <= 300
), flat AS (SELECT sid, unnest(games) AS g FROM cohort),
games AS (
  SELECT sid, coalesce(g.kill, 0) AS kill, coalesce(g.death, 0) AS death,
         coalesce(g.assist, 0) AS assist, coalesce(g.wards, 0) AS wards,
         CAST(CAST((CAST(g.cs AS HUGEINT) * 12000 + g.length) // (2 * g.length) AS DECIMAL(18, 0))
              * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS rate
  FROM flat
  WHERE sid IS NOT NULL AND g IS NOT NULL AND g.cs IS NOT NULL AND g.length IS NOT NULL AND g.length > 0
), totals AS (
  SELECT sid, sum(kill) AS kill_sum, sum(death) AS death_sum, sum(assist) AS assist_sum,
         sum(wards) AS wards_sum, sum(rate) AS rate_sum, count(*) AS n_games
  FROM games GROUP BY sid
), points AS (
  SELECT sid, [(kill_sum + assist_sum) / death_sum, wards_sum / n_games, CAST(rate_sum AS DOUBLE) / n_games] AS features
  FROM totals WHERE death_sum <> 0
), centres AS (
  SELECT cluster, centre FROM saved_centres WHERE model_name = 'kda3_k4'
), distances AS (
  SELECT p.sid, p.features, c.cluster, c.centre,
         (p.features[1] - c.centre[1]) * (p.features[1] - c.centre[1])
         + (p.features[2] - c.centre[2]) * (p.features[2] - c.centre[2])
         + (p.features[3] - c.centre[3]) * (p.features[3] - c.centre[3]) AS d2
  FROM points p CROSS JOIN centres c
), assigned AS (
  SELECT sid, features, arg_min(cluster, (d2, cluster)) AS cluster, min(d2) AS d2
  FROM distances GROUP BY sid, features
)
SELECT sid, features, cluster FROM assigned
