"""Structured Streaming versions of the batch jobs.

Records can arrive arbitrarily late and can replace records that were already counted, so no watermark could bound
a state store. State is kept in the stored tables instead: each micro-batch is merged into silver, and the silver
changes are then applied to the live tables.
"""
