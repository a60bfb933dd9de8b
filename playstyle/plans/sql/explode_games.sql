-- One row per cohort game entry; a NULL entry gives a row of NULL game fields.
WITH cohort AS (
  SELECT sid, sname, rank, games FROM player_docs
  WHERE updateAt = 1570936560 AND games IS NOT NULL AND rank IS NOT NULL AND rank <= 300
), flat AS (SELECT sid, sname, rank, unnest(games) AS g FROM cohort)
SELECT sid, sname, rank, g.gid AS gid, g.kill AS kill, g.death AS death, g.assist AS assist,
       g.wards AS wards, g.cs AS cs, g.length AS length
FROM flat
