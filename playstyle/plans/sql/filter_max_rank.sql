-- Documents ranked 300 or better; a missing rank fails.
SELECT * FROM player_docs WHERE rank IS NOT NULL AND rank <= 300
