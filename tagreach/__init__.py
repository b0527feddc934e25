"""tagreach: tag-based ad targeting and stream counting on Spark.

Turns stored user-tag cells into weights, scores users against ads by dot
product, picks each ad's audience, keeps keyed cell tables up to date in bulk
or as a stream, scores live profile messages and counts words per batch or
over sliding windows.  Everything is expressed with DataFrames, Spark SQL and
Structured Streaming so that Catalyst plans the work and it scales out.

Layout:
    sources/    table schemas and readers (batch and streaming)
    functions/  column expressions shared by the operators
    operators/  DataFrame -> DataFrame building blocks
    streaming/  Structured Streaming jobs and their idempotent sinks
    plans/      end-to-end jobs over a folder of input tables
"""

from tagreach.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
