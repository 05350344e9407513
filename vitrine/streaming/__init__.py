"""Structured Streaming jobs. Each ``start_*`` function returns its running query.

Jobs accept either a table or lake stream, which emits only committed writes, or any streaming
DataFrame.

Observations can arrive months late and must still be processed, so no job sets a watermark. State
is either bounded per link or product, or stored in a table that is pruned by date.
"""
