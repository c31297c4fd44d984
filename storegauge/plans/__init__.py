"""Batch jobs that read from a workspace, apply sources and operators, and write the results."""
