"""Structured Streaming consumers for messages, files and returns.

Each consumer stores its checkpoint and output tables in one folder. When restarted with the same
folder, it resumes from the checkpoint and processes only new data, with exactly-once semantics.
"""
