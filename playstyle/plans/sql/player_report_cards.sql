-- Each cohort player's kda3 features in each role, and the share of the role's other players with a lower value.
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
),
roles AS (SELECT gid, sid, arg_max(role, role_id) AS role FROM game_roles WHERE role IS NOT NULL GROUP BY gid, sid),
cards AS (
  SELECT role, sid, count(*) AS n_games,
         CASE WHEN sum(death) = 0 THEN NULL ELSE (sum(kill) + sum(assist)) / sum(death) END AS kda,
         sum(wards) / count(*) AS avg_wards, CAST(sum(rate) AS DOUBLE) / count(*) AS avg_cs_per_min
  FROM games JOIN roles USING (gid, sid) GROUP BY role, sid
)
SELECT role, sid, n_games, kda, avg_wards, avg_cs_per_min,
       CASE WHEN kda IS NOT NULL THEN (rank() OVER (PARTITION BY role ORDER BY kda NULLS LAST) - 1)
            / nullif(count(kda) OVER (PARTITION BY role) - 1, 0) END AS kda_pct,
       (rank() OVER (PARTITION BY role ORDER BY avg_wards) - 1) / nullif(count(*) OVER (PARTITION BY role) - 1, 0) AS wards_pct,
       (rank() OVER (PARTITION BY role ORDER BY avg_cs_per_min) - 1) / nullif(count(*) OVER (PARTITION BY role) - 1, 0) AS cs_pct
FROM cards
