"""Readers that parse delivered files and landed API responses into typed rows."""
