"""Built-in queries. Each takes a session and a directory (input tables or a warehouse) and returns a DataFrame.

Queries never modify their inputs. A query that runs a job uses a trial warehouse in scratch space and returns
the job's output, so any job can be safely dry-run on real data.
"""
