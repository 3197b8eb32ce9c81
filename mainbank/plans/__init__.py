"""The primacy scoring pipeline, from source tables through features to tiers.

Every step takes a list of periods and includes ``period`` in its keys, so a single month and a full backfill use the
same query plan, with one scan of each source.
"""
