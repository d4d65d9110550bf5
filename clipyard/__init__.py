"""Spark jobs that load, validate, update and report on the tables of a video site and its shop."""

__version__ = "0.1.0"
