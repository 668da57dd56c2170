"""Structured Streaming jobs over door actions and sensor readings.

The transformations are the batch ones from ``velomon.operators``; a job only
adds a source, an output mode, a sink and a checkpoint. Restarting a job with
the same checkpoint folder resumes from the last committed batch, so no input
row is lost or counted twice.
"""
