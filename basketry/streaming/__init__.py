"""Structured Streaming jobs that keep shop tables and reports current as rows arrive."""
