"""Structured Streaming jobs that incrementally update warehouse tables as rows and files arrive.

Each job function returns a configured ``DataStreamWriter``, so the caller chooses the trigger. Each also
has a ``stream_*(spark, data_dir)`` entry point that replays a stored table through it.
"""
