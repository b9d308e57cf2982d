"""Named jobs over a folder of stored tables; each takes (spark, folder) and returns a DataFrame."""
