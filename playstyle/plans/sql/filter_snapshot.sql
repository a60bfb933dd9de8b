-- Documents of crawl 1570936560 exactly.
SELECT * FROM player_docs WHERE updateAt = 1570936560
