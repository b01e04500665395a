"""Jobs: each binds the landed tables under a data folder to operators and returns a DataFrame."""
