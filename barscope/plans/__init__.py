"""Named queries. Each takes a session and a folder of raw tables, and returns a DataFrame.

A query that runs a job does so in a scratch warehouse on the cluster's shared folder, and returns
what the job stored. To keep the results, call the job itself with a warehouse of your own.
"""
