"""Jobs: each function takes (spark, root of the evidence tables) and returns a DataFrame."""
