-- Each player's best rank per crawl (in seconds) next to that of their previous crawl.
WITH docs AS (
  SELECT sid, rank, CASE WHEN updateAt > 100000000000 THEN updateAt // 1000 ELSE updateAt END AS crawl
  FROM player_docs WHERE sid IS NOT NULL AND rank IS NOT NULL AND updateAt IS NOT NULL
), ranks AS (SELECT sid, crawl, min(rank) AS rank FROM docs GROUP BY sid, crawl),
steps AS (
  SELECT *, lag(crawl) OVER w AS prev_crawl, lag(rank) OVER w AS prev_rank
  FROM ranks WINDOW w AS (PARTITION BY sid ORDER BY crawl)
)
SELECT *, CAST(prev_rank AS BIGINT) - rank AS climbed,
       CASE WHEN rank <= 300 AND prev_rank > 300 THEN 'entered' WHEN rank > 300 AND prev_rank <= 300 THEN 'left' END AS move
FROM steps
