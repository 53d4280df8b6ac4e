"""Tables maintained incrementally by Structured Streaming.

Device clocks can run ahead and retries can arrive at any time, so an event-time watermark would
drop valid rows. A state store keyed by user would also skew a bot's entire history into one task.
Event-time jobs therefore keep their state in partitioned tables, which ``foreachBatch`` updates
using the batch operators. Each micro-batch appends only its changes and commits exactly once.
"""
