-- Games and players of each role in each cluster of stored model kda3_k4, over the cohort's valid games.
WITH cohort AS (
  SELECT sid, unnest(games) AS g FROM player_docs
  WHERE updateAt = 1570936560 AND games IS NOT NULL AND rank IS NOT NULL AND rank <= 300
), games AS (
  SELECT sid, g.gid AS gid, coalesce(g.kill, 0) AS kill, coalesce(g.death, 0) AS death,
         coalesce(g.assist, 0) AS assist, coalesce(g.wards, 0) AS wards,
         CAST(CAST((CAST(g.cs AS HUGEINT) * 12000 + g.length) // (2 * g.length) AS DECIMAL(18, 0))
              * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS rate
  FROM cohort
  WHERE sid IS NOT NULL AND g IS NOT NULL AND g.cs IS NOT NULL AND g.length IS NOT NULL AND g.length > 0
), points AS (
  SELECT sid, [(sum(kill) + sum(assist)) / sum(death), sum(wards) / count(*), CAST(sum(rate) AS DOUBLE) / count(*)] AS features
  FROM games GROUP BY sid HAVING sum(death) <> 0
), distances AS (
  SELECT p.sid, c.cluster,
         (p.features[1] - c.centre[1]) * (p.features[1] - c.centre[1])
         + (p.features[2] - c.centre[2]) * (p.features[2] - c.centre[2])
         + (p.features[3] - c.centre[3]) * (p.features[3] - c.centre[3]) AS d2
  FROM points p CROSS JOIN saved_centres c WHERE c.model_name = 'kda3_k4'
), labelled AS (SELECT sid, arg_min(cluster, (d2, cluster)) AS cluster FROM distances GROUP BY sid),
roles AS (SELECT gid, sid, arg_max(role, role_id) AS role FROM game_roles WHERE role IS NOT NULL GROUP BY gid, sid),
mix AS (
  SELECT cluster, role, count(*) AS n_games, count(DISTINCT sid) AS n_players
  FROM games JOIN labelled USING (sid) LEFT JOIN roles USING (gid, sid)
  GROUP BY cluster, role
)
SELECT *, n_games / sum(n_games) OVER (PARTITION BY cluster) AS share FROM mix
