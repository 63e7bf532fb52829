"""Operators for tagged citation service responses and JSON exports of their keywords.

``fetches`` has one response per row: ``fetch_id``, ``fetched_at`` and the ``medline`` text.
"""
