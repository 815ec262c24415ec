"""Structured Streaming jobs over stored fetches and survey answers.

Every job reads its table as a stream, keeps its progress in a checkpoint folder next to
the tables it maintains, and writes with ``foreachBatch`` in a way that a replayed batch
cannot duplicate: appends are keyed by the fetch that produced them, and change logs
overwrite their own ``batch_id`` partition.
"""
