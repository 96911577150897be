"""Streaming jobs that incrementally update stored tables as extract files arrive.

Rows may arrive months late and must still count, so there are no watermarks. Job state is kept in
sharded tables on shared storage rather than on the executors. A micro-batch reads only the shards
covering its IDs and dates, so its cost does not grow with the history.
"""
