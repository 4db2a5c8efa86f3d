"""Structured Streaming jobs: layer promotion, streamed upserts and running totals.

Every job runs with ``trigger(availableNow=True)``: it consumes what has arrived, records
its progress in its own checkpoint and stops, so a scheduler can start it again at any time;
a rerun with no new input adds nothing, and a run stopped half-way is finished by the next.
"""
