-- The kda3 feature rows followed by every probe point, repeats kept.
WITH cohort AS (
  SELECT sid, games FROM player_docs
  WHERE updateAt = 1570936560 AND games IS NOT NULL AND rank IS NOT NULL AND rank <= 300
), flat AS (SELECT sid, unnest(games) AS g FROM cohort),
games AS (
  SELECT sid, g.gid AS gid, coalesce(g.kill, 0) AS kill, coalesce(g.death, 0) AS death,
         coalesce(g.assist, 0) AS assist, coalesce(g.wards, 0) AS wards,
         CAST(CAST((CAST(g.cs AS HUGEINT) * 12000 + g.length) // (2 * g.length) AS DECIMAL(18, 0))
              * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS rate
  FROM flat
  WHERE sid IS NOT NULL AND g IS NOT NULL AND g.cs IS NOT NULL AND g.length IS NOT NULL AND g.length > 0
), totals AS (
  SELECT sid, CAST(sum(kill) AS BIGINT) AS kill_sum, CAST(sum(death) AS BIGINT) AS death_sum,
         CAST(sum(assist) AS BIGINT) AS assist_sum, CAST(sum(wards) AS BIGINT) AS wards_sum,
         CAST(sum(rate) AS DECIMAL(22, 2)) AS rate_sum, count(*) AS n_games
  FROM games GROUP BY sid
)
SELECT sid, CASE WHEN death_sum = 0 THEN NULL ELSE (kill_sum + assist_sum) / death_sum END AS kda,
       wards_sum / n_games AS avg_wards, CAST(rate_sum AS DOUBLE) / n_games AS avg_cs_per_min
FROM totals
UNION ALL
SELECT sid, kda, avg_wards, avg_cs_per_min FROM probe_players
