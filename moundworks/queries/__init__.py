"""Ready-made queries. Each takes a session and a data folder and returns a DataFrame.

The data folder is only read. A query that keeps tables does so in a fresh namespace in the cluster's
shared folder. To run the same jobs against a lasting namespace, use `moundworks.plans` and
`moundworks.streaming`, or the command line.
"""
