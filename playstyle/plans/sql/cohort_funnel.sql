-- Row counts at each stage from stored documents to clusterable players.
WITH cohort AS (
  SELECT sid, games FROM player_docs
  WHERE updateAt = 1570936560 AND games IS NOT NULL AND rank IS NOT NULL AND rank <= 300
), flat AS (SELECT sid, unnest(games) AS g FROM cohort),
games AS (
  SELECT sid, coalesce(g.death, 0) AS death FROM flat
  WHERE sid IS NOT NULL AND g IS NOT NULL AND g.cs IS NOT NULL AND g.length IS NOT NULL AND g.length > 0
), totals AS (SELECT sid, sum(death) AS death_sum FROM games GROUP BY sid)
SELECT (SELECT count(*) FROM player_docs) AS docs,
       (SELECT count(*) FROM player_docs WHERE updateAt = 1570936560) AS snapshot_docs,
       (SELECT count(*) FROM player_docs WHERE updateAt = 1570936560 AND games IS NOT NULL) AS game_docs,
       (SELECT count(*) FROM cohort) AS cohort_docs,
       (SELECT count(*) FROM flat) AS entries,
       (SELECT count(*) FROM games) AS valid_games,
       (SELECT count(*) FROM flat) - (SELECT count(*) FROM games) AS invalid_games,
       (SELECT count(*) FROM totals) AS players,
       (SELECT count(*) FROM totals WHERE death_sum = 0) AS null_kda_players
