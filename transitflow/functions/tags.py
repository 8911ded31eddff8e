"""Stop tag conventions of the feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes removed, in this order, to map a stop tag to its physical node:
# inbound / outbound halves of a stop pair across the street, and terminal arrival stops.
NODE_SUFFIXES = ("_IB", "_OB", "_ar")


def stop_node(tag: Column) -> Column:
    """Physical node of a stop tag: every ``_IB``, then ``_OB``, then ``_ar`` deleted anywhere."""
    out = tag
    for suffix in NODE_SUFFIXES:
        out = F.replace(out, F.lit(suffix), F.lit(""))
    return out
