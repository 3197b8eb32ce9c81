"""Scheduled jobs that publish scores: the monthly close, backfill and reprocessing of late-arriving data."""
