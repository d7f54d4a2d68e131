"""Batch jobs that process input tables and write the results to the given output locations."""
