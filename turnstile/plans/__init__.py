"""Jobs: each takes a session and a folder of input tables and returns a DataFrame.

Jobs that the product runs to build tables also write them (under the shared
folder named by ``spark.checkpoint.dir``) and return the written table read
back. Parameters have defaults so a job can run with no arguments.
"""
