"""Structured Streaming jobs: sample ingest, live summaries and partition refreshes.

Each job runs with ``trigger(availableNow=True)`` by default, processing
everything that has landed and stopping; scheduled again, it resumes from
its checkpoint so every input file is processed exactly once.
"""
