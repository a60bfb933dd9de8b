-- Cohort documents reduced to player id, name, rank and games list.
SELECT sid, sname, rank, games AS gs FROM player_docs
WHERE updateAt = 1570936560 AND games IS NOT NULL AND rank IS NOT NULL AND rank <= 300
