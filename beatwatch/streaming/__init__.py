"""Structured Streaming jobs. Each takes a stream and an output directory, and returns an unstarted ``StreamJob``.

Late heartbeats must never be dropped, so no job sets a watermark. State grows only with the number of
patients and hours, never with the number of messages.
"""
