"""Incremental, restartable versions of the loads, built on Structured Streaming.

Every stream keeps its progress in a checkpoint folder on the shared file
system, so a stopped or failed run resumes where it left off.  Sinks are
idempotent per micro-batch: a replayed batch rewrites its own output instead
of adding to it, which together with the checkpoint gives exactly-once tables.
"""
