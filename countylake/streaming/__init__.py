"""Structured Streaming jobs over landed case files and delivered messages.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` with an idempotent step (append-if-new or replace), so a
micro-batch replayed after a failure or restart changes nothing.
"""
