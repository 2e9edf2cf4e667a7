"""Batch jobs that read and write the bronze, silver and gold tables of a data lake."""
