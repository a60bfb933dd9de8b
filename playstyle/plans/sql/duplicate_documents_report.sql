-- (crawl, player) pairs stored more than once, with distinct ids and total game entries.
SELECT updateAt, sid, count(*) AS n_rows, count(DISTINCT doc_id) AS n_doc_ids,
       CAST(coalesce(sum(len(games)), 0) AS BIGINT) AS n_entries
FROM player_docs WHERE sid IS NOT NULL
GROUP BY updateAt, sid HAVING count(*) > 1
