"""Structured Streaming jobs that incrementally update versioned tables from ledger records.

Each ``start_*`` function takes a streaming DataFrame of ledger rows from any source. Each ``run_*``
entry point replays a stored ledger through it. Restarting with the same output directory resumes
from the checkpoint. Late records are never dropped, so no job uses a watermark.
"""
