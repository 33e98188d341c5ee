"""Structured Streaming versions of the incremental jobs.

Every job takes a streaming DataFrame of ``(file_path, line)`` rows (from
``sources.stream_lines`` or any other streaming source), an output folder and
a checkpoint folder.  Progress and operator state live in the checkpoint, so
a restarted query resumes where it stopped.  Results are written by sinks
that are idempotent per micro-batch id, so a batch replayed after a failure
never counts twice.
"""
