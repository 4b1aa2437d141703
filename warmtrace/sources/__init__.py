"""Readers for landed text files and storage for tables shared between jobs."""
