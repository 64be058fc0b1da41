"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

They run the library's jobs on the input tables with default parameters. Jobs that persist tables
get a new warehouse under the checkpoint directory, so a query never modifies its inputs.
"""
