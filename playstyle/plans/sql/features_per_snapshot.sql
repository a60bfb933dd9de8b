-- kda3 features per (crawl, player) over the ranked documents of every crawl.
WITH ranked AS (
  SELECT updateAt, sid, games FROM player_docs
  WHERE games IS NOT NULL AND rank IS NOT NULL AND rank <= 300
), flat AS (SELECT updateAt, sid, unnest(games) AS g FROM ranked),
games AS (
  SELECT updateAt, sid, coalesce(g.kill, 0) AS kill, coalesce(g.death, 0) AS death,
         coalesce(g.assist, 0) AS assist, coalesce(g.wards, 0) AS wards,
         CAST(CAST((CAST(g.cs AS HUGEINT) * 12000 + g.length) // (2 * g.length) AS DECIMAL(18, 0))
              * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS rate
  FROM flat
  WHERE sid IS NOT NULL AND g IS NOT NULL AND g.cs IS NOT NULL AND g.length IS NOT NULL AND g.length > 0
)
SELECT updateAt, sid, count(*) AS n_games,
       CASE WHEN sum(death) = 0 THEN NULL ELSE CAST(sum(kill) + sum(assist) AS DOUBLE) / sum(death) END AS kda,
       CAST(sum(wards) AS DOUBLE) / count(*) AS avg_wards,
       CAST(sum(rate) AS DOUBLE) / count(*) AS avg_cs_per_min
FROM games GROUP BY updateAt, sid
