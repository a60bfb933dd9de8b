-- cs * 60 / length per cohort game, rounded half up to cents with integer arithmetic.
WITH cohort AS (
  SELECT sid, games FROM player_docs
  WHERE updateAt = 1570936560 AND games IS NOT NULL AND rank IS NOT NULL AND rank <= 300
), flat AS (SELECT sid, unnest(games) AS g FROM cohort)
SELECT sid, g.gid AS gid, g.cs AS cs, g.length AS length,
       CASE WHEN g.cs IS NULL OR g.length IS NULL OR g.length <= 0 THEN NULL
            ELSE CAST(CAST((CAST(g.cs AS HUGEINT) * 12000 + g.length) // (2 * g.length) AS DECIMAL(18, 0))
                      * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(12, 2)) END AS cs_per_min
FROM flat
