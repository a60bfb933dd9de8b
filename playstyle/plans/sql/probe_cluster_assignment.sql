-- Nearest centre and its distance for every complete probe point under every stored kda3 model.
WITH probes AS (
  SELECT probe_id, sid, [kda, avg_wards, avg_cs_per_min] AS f FROM probe_players
  WHERE kda IS NOT NULL AND avg_wards IS NOT NULL AND avg_cs_per_min IS NOT NULL
), distances AS (
  SELECT p.probe_id, c.model_name, p.sid, c.cluster,
         (p.f[1] - c.centre[1]) * (p.f[1] - c.centre[1])
         + (p.f[2] - c.centre[2]) * (p.f[2] - c.centre[2])
         + (p.f[3] - c.centre[3]) * (p.f[3] - c.centre[3]) AS d2
  FROM probes p CROSS JOIN saved_centres c WHERE c.space = 'kda3'
)
SELECT probe_id, model_name, sid, arg_min(cluster, (d2, cluster)) AS cluster, sqrt(min(d2)) AS distance
FROM distances GROUP BY probe_id, model_name, sid
