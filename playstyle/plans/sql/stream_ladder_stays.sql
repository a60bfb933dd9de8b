-- Runs of each player's successive crawls with a rank up to 300, and the crawl that ended them.
WITH docs AS (
  SELECT sid, rank, CASE WHEN updateAt > 100000000000 THEN updateAt // 1000 ELSE updateAt END AS crawl
  FROM player_docs WHERE sid IS NOT NULL AND rank IS NOT NULL AND updateAt IS NOT NULL
), ranks AS (SELECT sid, crawl, min(rank) AS rank FROM docs GROUP BY sid, crawl),
runs AS (
  SELECT *, count(*) FILTER (rank > 300) OVER w AS run, lead(crawl) OVER w AS next_crawl
  FROM ranks WINDOW w AS (PARTITION BY sid ORDER BY crawl)
)
SELECT sid, min(crawl) AS entered, max(crawl) AS last_crawl, count(*) AS n_crawls, min(rank) AS best_rank, arg_max_null(next_crawl, crawl) AS left_at
FROM runs WHERE rank <= 300 GROUP BY sid, run
