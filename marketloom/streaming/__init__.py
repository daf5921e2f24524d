"""Incremental jobs: each one processes the files that have landed since its last run, then stops.

Bars and predictions can arrive weeks late and must still be processed, so no watermark could safely
evict streaming state. The jobs instead keep their state in warehouse tables, read only the dates
affected by each batch, and make every write safe to retry.
"""
