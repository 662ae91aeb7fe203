"""Structured Streaming versions of the ingest and live-report jobs.

Every query keeps its progress and state in a checkpoint folder under the session's shared
``spark.checkpoint.dir``; restarting with the same folder resumes exactly where the last
committed batch ended, so no input is lost or counted twice.
"""
