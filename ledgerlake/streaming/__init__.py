"""Structured Streaming versions of the sync, usage, monitoring, webhook and delivery jobs.

Each job takes streaming DataFrames read from landed files, keeps a checkpoint, and agrees
with its batch twin once the input is consumed.
"""
