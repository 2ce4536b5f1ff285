"""Tables maintained incrementally from batches of order updates.

Each batch contains ``order_updates`` rows. Batches may arrive late, overlap or be replayed.
"""
