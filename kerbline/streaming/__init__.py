"""Structured Streaming jobs.

A job consists of a streaming DataFrame and a target folder, which holds its tables and its
checkpoint. `start(interval)` runs it continuously; `catch_up()` processes the available data and stops.
Both resume from the checkpoint in that folder. The functions that take a session and a data folder
process an archived stream to the end and return the job's result.
"""
