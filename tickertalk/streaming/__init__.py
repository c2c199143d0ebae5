"""Tables that are incrementally updated from streams.

Harvested rows can arrive years late and items can be re-fetched, and none of that data may be dropped.
These streams therefore use no watermarks. Each result matches a batch job over the same rows,
regardless of arrival order, micro-batch boundaries or restarts.
"""
