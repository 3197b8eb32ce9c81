"""Catalog a shared repository of SQL files: parse headers, run audits and build a Markdown index per directory.

The input is any table with ``path`` and ``content`` columns. Only a file's comment header is parsed, never its SQL.
"""
