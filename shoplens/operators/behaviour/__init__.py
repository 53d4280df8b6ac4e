"""Clickstream analytics for visitor behaviour on the site.

Events are ordered by ``(ts, event_id)``. Bot traffic can heavily skew the data, so no operator here
sends all of a user's raw events to one task: they are pre-aggregated or partitioned by time first.
"""
