"""Structured Streaming jobs that keep the report's inputs current.

Every job reads its raw table(s) with ``readStream`` and the declared schema,
keeps its progress in a checkpoint folder under the session's shared
``spark.checkpoint.dir`` and writes to a stored table next to it; stopping and
restarting resumes from the last committed micro-batch.  ``run_*`` functions
process everything available (``availableNow``) and return the stored result.
"""
