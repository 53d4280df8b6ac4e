"""End-to-end jobs: the five analysis pipelines, and incremental loads for stored tables.

Each job takes a folder of raw tables and an output folder, and returns its main table as stored.
"""
