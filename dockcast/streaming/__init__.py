"""Structured Streaming jobs over landing folders.

Each job keeps its progress in a checkpoint under its output folder and writes every
micro-batch idempotently: a batch's output goes to a partition named by its batch id and
replaces it, so a batch replayed after a failure rewrites the same files instead of adding
copies. ``trigger_once=True`` (the default for the table jobs) processes everything
available and stops; a restart continues where the checkpoint left off.
"""
