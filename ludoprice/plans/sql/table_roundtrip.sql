-- The stored games table, unchanged.
SELECT * FROM game_rows
