-- Cohort game entries the feature job rejects, with the first reason that applies.
WITH cohort AS (
  SELECT sid, games FROM player_docs
  WHERE updateAt = 1570936560 AND games IS NOT NULL AND rank IS NOT NULL AND rank <= 300
), flat AS (SELECT sid, unnest(games) AS g FROM cohort),
reasons AS (
  SELECT sid, g.gid AS gid,
         CASE WHEN sid IS NULL THEN 'null_sid'
              WHEN g IS NULL THEN 'null_game'
              WHEN g.cs IS NULL THEN 'null_cs'
              WHEN g.length IS NULL THEN 'null_length'
              WHEN g.length <= 0 THEN 'bad_length' END AS reason
  FROM flat
)
SELECT * FROM reasons WHERE reason IS NOT NULL
