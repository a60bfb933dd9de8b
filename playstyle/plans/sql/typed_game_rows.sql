-- Valid cohort games with counters as doubles (NULL read as 0) and the rounded per-game rate.
WITH cohort AS (
  SELECT sid, sname, rank, games FROM player_docs
  WHERE updateAt = 1570936560 AND games IS NOT NULL AND rank IS NOT NULL AND rank <= 300
), flat AS (SELECT sid, sname, rank, unnest(games) AS g FROM cohort)
SELECT sid, CAST(rank AS DOUBLE) AS rank, sname, g.gid AS gid,
       CAST(coalesce(g.kill, 0) AS DOUBLE) AS kill, CAST(coalesce(g.death, 0) AS DOUBLE) AS death,
       CAST(coalesce(g.assist, 0) AS DOUBLE) AS assist, CAST(coalesce(g.wards, 0) AS DOUBLE) AS wards,
       CAST((CAST(g.cs AS HUGEINT) * 12000 + g.length) // (2 * g.length) AS DOUBLE) / 100 AS cs_per_min
FROM flat
WHERE sid IS NOT NULL AND g IS NOT NULL AND g.cs IS NOT NULL AND g.length IS NOT NULL AND g.length > 0
