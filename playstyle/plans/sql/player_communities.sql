-- Connected players of pairs who met in at least two games that are 5 % of the games of both.
WITH RECURSIVE entries AS (SELECT sid, unnest(games) AS g FROM player_docs WHERE sid IS NOT NULL),
played AS (SELECT DISTINCT sid, g.gid AS gid FROM entries WHERE g.gid IS NOT NULL),
games AS (SELECT sid, count(*) AS n FROM played GROUP BY sid),
links AS (
  SELECT a.sid AS a, b.sid AS b
  FROM played a JOIN played b ON a.gid = b.gid AND a.sid <> b.sid JOIN games ga ON ga.sid = a.sid JOIN games gb ON gb.sid = b.sid
  GROUP BY a.sid, b.sid, ga.n, gb.n HAVING count(*) >= 2 AND count(*) >= 0.05 * ga.n AND count(*) >= 0.05 * gb.n
),
reached AS (SELECT a, a AS b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
members AS (SELECT a AS sid, min(b) AS community FROM reached GROUP BY a),
partners AS (SELECT a AS sid, count(*) AS n_partners FROM links GROUP BY a)
SELECT sid, community, count(*) OVER (PARTITION BY community) AS n_players, n_partners FROM members JOIN partners USING (sid)
