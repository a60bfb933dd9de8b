-- The probe points shaped as kda3 feature rows.
SELECT sid, kda, avg_wards, avg_cs_per_min FROM probe_players
