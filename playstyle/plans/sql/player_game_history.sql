-- Each player's game once: counters of the latest crawl listing it, and the crawls that do.
WITH docs AS (
  SELECT sid, doc_id, games, CASE WHEN updateAt > 100000000000 THEN updateAt // 1000 ELSE updateAt END AS crawl
  FROM player_docs WHERE sid IS NOT NULL
), entries AS (SELECT sid, doc_id, crawl, unnest(games) AS g, generate_subscripts(games, 1) AS pos FROM docs),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sid, g.gid ORDER BY crawl DESC NULLS LAST, doc_id DESC, pos) AS place
  FROM entries WHERE g.gid IS NOT NULL
), crawls AS (
  SELECT sid, g.gid AS gid, min(crawl) AS first_crawl, max(crawl) AS last_crawl, count(DISTINCT crawl) AS n_crawls
  FROM entries WHERE g.gid IS NOT NULL GROUP BY sid, g.gid
)
SELECT r.sid, c.gid, r.g.kill AS kill, r.g.death AS death, r.g.assist AS assist, r.g.wards AS wards,
       r.g.cs AS cs, r.g.length AS length, first_crawl, last_crawl, n_crawls
FROM ranked r JOIN crawls c ON r.sid = c.sid AND r.g.gid = c.gid
WHERE place = 1
