-- Documents whose games field is present (an empty list passes).
SELECT * FROM player_docs WHERE games IS NOT NULL
