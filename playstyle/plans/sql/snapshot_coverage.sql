-- Per stored crawl id: documents, distinct players, documents with games, ranked documents, game entries.
SELECT updateAt, count(*) AS docs, count(DISTINCT sid) AS players,
       count(games) AS game_docs,
       count(*) FILTER (WHERE games IS NOT NULL AND rank IS NOT NULL AND rank <= 300) AS ranked_docs,
       CAST(coalesce(sum(len(games)), 0) AS BIGINT) AS entries
FROM player_docs GROUP BY updateAt
