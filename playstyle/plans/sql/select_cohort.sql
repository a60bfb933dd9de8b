-- The clustering cohort: crawl 1570936560, games present, rank at most 300.
SELECT * FROM player_docs
WHERE updateAt = 1570936560 AND games IS NOT NULL AND rank IS NOT NULL AND rank <= 300
