"""The catalogue's analytical queries and the jobs that run them over table folders."""
