-- One row per stored document and defect that silently changes selection or grouping.
SELECT doc_id, 'null_sid' AS issue FROM player_docs WHERE sid IS NULL
UNION ALL SELECT doc_id, 'padded_sid' FROM player_docs WHERE sid <> trim(sid)
UNION ALL SELECT doc_id, 'null_rank' FROM player_docs WHERE rank IS NULL
UNION ALL SELECT doc_id, 'bad_update_at' FROM player_docs WHERE updateAt IS NULL OR updateAt > 100000000000
UNION ALL SELECT doc_id, 'null_games' FROM player_docs WHERE games IS NULL
UNION ALL SELECT doc_id, 'null_entry' FROM player_docs WHERE list_count(games) < len(games)
