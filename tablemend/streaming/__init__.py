"""Data quality checks and repairs on Structured Streaming.

Rows can arrive years late and none may be dropped, so no watermark could ever expire state. The
jobs therefore keep their state in the stored tables they already maintain, and merge each
micro-batch into them. This also preserves adaptive query execution and its skew handling, which
Spark disables for stateful streams.

Each job consists of a class with a ``process(batch, version)`` method, which ``runner.start`` can
attach to any streaming source, and a function that runs it on the files in a dataset directory.
"""
