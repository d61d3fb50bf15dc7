"""Batch ETL stages: extract, clean, look up, merge and publish."""
