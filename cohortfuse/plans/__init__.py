"""Named queries. Each takes a session and a folder of study tables and returns a DataFrame."""
