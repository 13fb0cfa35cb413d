"""Structured Streaming jobs over the access log and the catalog change feed.

Sources are file streams with declared schemas; sinks are written in
``foreachBatch`` through tables that ignore keys they already hold, so a batch
replayed after a crash or a restart adds nothing.  Progress is checkpointed
under the session's shared folder.
"""
