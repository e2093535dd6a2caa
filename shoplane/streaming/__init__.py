"""Structured Streaming jobs: catalog upserts, order landing and loading,
web event ingestion, live daily sales and live sales alerts.

Every job resumes from its checkpoint. Output written inside
``foreachBatch`` is keyed by the micro-batch id and written with dynamic
partition overwrite, so a micro-batch replayed after a crash replaces its
own output instead of adding to it.
"""
