-- The split of each player's crawls that leaves the least scatter of the kda3 points around the means of both parts.
WITH ranked AS (
  SELECT CASE WHEN updateAt > 100000000000 THEN updateAt // 1000 ELSE updateAt END AS updateAt, sid, games FROM player_docs
  WHERE games IS NOT NULL AND rank IS NOT NULL AND rank <= 300
), flat AS (SELECT updateAt, sid, unnest(games) AS g FROM ranked),
games AS (
  SELECT updateAt, sid, coalesce(g.kill, 0) AS kill, coalesce(g.death, 0) AS death,
         coalesce(g.assist, 0) AS assist, coalesce(g.wards, 0) AS wards,
         CAST(CAST((CAST(g.cs AS HUGEINT) * 12000 + g.length) // (2 * g.length) AS DECIMAL(18, 0))
              * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) AS rate
  FROM flat
  WHERE sid IS NOT NULL AND g IS NOT NULL AND g.cs IS NOT NULL AND g.length IS NOT NULL AND g.length > 0
), features AS (
  SELECT updateAt, sid, count(*) AS n_games,
         CASE WHEN sum(death) = 0 THEN NULL ELSE CAST(sum(kill) + sum(assist) AS DOUBLE) / sum(death) END AS kda,
         CAST(sum(wards) AS DOUBLE) / count(*) AS avg_wards,
         CAST(sum(rate) AS DOUBLE) / count(*) AS avg_cs_per_min
  FROM games GROUP BY updateAt, sid
), points AS (
  SELECT sid, updateAt AS crawl, kda, avg_wards AS wards, avg_cs_per_min AS cs FROM features
  WHERE kda IS NOT NULL AND updateAt IS NOT NULL
), whole AS (
  SELECT sid, count(*) * (var_pop(kda) + var_pop(wards) + var_pop(cs)) AS scatter
  FROM points GROUP BY sid HAVING min((kda, wards, cs)) <> max((kda, wards, cs))
), parts AS (
  SELECT s.sid, s.crawl AS change_crawl, p.crawl >= s.crawl AS later, count(*) AS n, avg(p.kda) AS kda, avg(p.wards) AS wards, avg(p.cs) AS cs,
         count(*) * (var_pop(p.kda) + var_pop(p.wards) + var_pop(p.cs)) AS scatter
  FROM points s JOIN points p ON s.sid = p.sid GROUP BY ALL HAVING count(*) >= 2
), splits AS (
  SELECT a.*, b.kda AS kda_after, b.wards AS wards_after, b.cs AS cs_after, a.scatter + b.scatter AS remaining,
         min(a.scatter + b.scatter) OVER (PARTITION BY a.sid) AS least
  FROM parts a JOIN parts b ON a.sid = b.sid AND a.change_crawl = b.change_crawl AND NOT a.later AND b.later
)
SELECT sid, change_crawl, kda AS kda_before, kda_after, wards AS wards_before, wards_after, cs AS cs_before, cs_after,
       1 - remaining / whole.scatter AS explained
FROM splits JOIN whole USING (sid) WHERE remaining <= least * (1 + 1e-9) + whole.scatter * 1e-13
QUALIFY row_number() OVER (PARTITION BY sid ORDER BY change_crawl) = 1
