-- Groups of cohort players within 1.0 of at least five, and the players outside of them.
WITH RECURSIVE cohort AS (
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
), points AS (
  SELECT sid, (kill_sum + assist_sum) / death_sum AS x, wards_sum / n_games AS y, CAST(rate_sum AS DOUBLE) / n_games AS z
  FROM totals WHERE death_sum <> 0
), pairs AS (
  SELECT a.sid AS a, b.sid AS b, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)) AS distance
  FROM points a CROSS JOIN points b WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)) <= 1.0
), core AS (SELECT a AS sid FROM pairs GROUP BY a HAVING count(*) >= 5),
links AS (SELECT a, b FROM pairs WHERE a IN (FROM core) AND b IN (FROM core)),
reached AS (SELECT sid AS a, sid AS b FROM core UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
styles AS (SELECT a AS sid, min(b) AS style FROM reached GROUP BY a),
edges AS (SELECT a AS sid, arg_min(b, (distance, b)) AS nearest FROM pairs WHERE b IN (FROM core) AND a NOT IN (FROM core) GROUP BY a)
SELECT p.sid, x AS kda, y AS avg_wards, z AS avg_cs_per_min,
       CASE WHEN own.sid IS NOT NULL THEN 'core' WHEN edges.sid IS NOT NULL THEN 'edge' ELSE 'rare' END AS kind,
       coalesce(own.style, near.style) AS style
FROM points p LEFT JOIN styles own USING (sid) LEFT JOIN edges ON edges.sid = p.sid LEFT JOIN styles near ON near.sid = edges.nearest
