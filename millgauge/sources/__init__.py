"""Readers for input tables and folders, and storage for job outputs."""
