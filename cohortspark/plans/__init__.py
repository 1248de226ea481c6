"""Jobs of the study: each reads stored tables or sheets from a folder and returns a DataFrame."""
