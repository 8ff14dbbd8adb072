"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

They only pass input tables to `tallyway.operators` and `tallyway.models`, which implement the logic.
"""
