"""Tables that are updated incrementally from a stream or from scheduled batch loads.

Both ingestion modes must share state, so the stored table serves as the state store. Each batch
is reduced to partial aggregates that merge in any order, and only the affected keys are written.
"""
