"""Batch jobs that take inputs and a configuration and write their results to output folders."""
