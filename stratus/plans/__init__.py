"""End-to-end jobs. Each takes a session and the folder that holds the
project tables and returns the job's result as a DataFrame."""
