"""Structured Streaming jobs over the follow event log and over folders of edge files.

Every job is a function that starts a streaming query and returns the
:class:`~pyspark.sql.streaming.StreamingQuery`.  Progress (processed files or
offsets, operator state) lives in the checkpoint folder the caller passes, so
a stopped job restarted with the same checkpoint resumes where it stopped
and never applies an input twice.  Pass ``trigger={"availableNow": True}``
to process what is there and stop, or ``{"processingTime": "1 minute"}`` to
run continuously.
"""
