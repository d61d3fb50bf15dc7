"""Batch jobs.

A job is a function that takes a SparkSession and a data folder and returns a DataFrame. Jobs that
write also accept an `output` folder, which defaults to a scratch folder. Each job's DataFrame
transformations are defined alongside it so they can be reused on tables from other sources.
"""
