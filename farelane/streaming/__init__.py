"""Structured Streaming jobs.

Each job is a class that takes a landing folder to monitor and a dedicated output folder, which also
holds its checkpoints. ``start`` runs the job, ``catch_up`` runs it until all available input has been
processed, and ``read`` returns its current result. Any job can be stopped and restarted.
"""
