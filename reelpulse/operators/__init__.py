"""DataFrame -> DataFrame operators over viewing events and speed-layer logs.

Operators do no I/O and never collect; the same definitions serve batch and
streaming input wherever Spark allows.
"""
