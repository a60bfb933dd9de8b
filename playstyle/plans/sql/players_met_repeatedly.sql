-- Pairs of players who both played at least two of the same games.
WITH entries AS (SELECT sid, unnest(games) AS g FROM player_docs WHERE sid IS NOT NULL),
played AS (SELECT DISTINCT sid, g.gid AS gid FROM entries WHERE g.gid IS NOT NULL),
games AS (SELECT sid, count(*) AS n FROM played GROUP BY sid),
pairs AS (
  SELECT a.sid AS sid_a, b.sid AS sid_b, count(*) AS n_games
  FROM played a JOIN played b ON a.gid = b.gid AND a.sid < b.sid
  GROUP BY a.sid, b.sid HAVING count(*) >= 2
)
SELECT sid_a, sid_b, n_games, n_games / a.n AS share_a, n_games / b.n AS share_b
FROM pairs JOIN games a ON a.sid = sid_a JOIN games b ON b.sid = sid_b
