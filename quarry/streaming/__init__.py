"""Continuously updated jobs on Structured Streaming.

Inputs are folders that keep receiving files; outputs are tables that hold
one complete snapshot per micro-batch, so a reader always sees a finished
result and a replayed batch rewrites only its own snapshot. Progress and
operator state live in the checkpoint folder, so a stopped job resumes
without losing or double counting rows.
"""
