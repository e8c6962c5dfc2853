"""Tables maintained by merging each batch of deliveries into stored state, instead of a full rebuild from silver.

A batch contains the bronze rows of one or more complete deliveries. Loads are idempotent: reapplying a delivery is
a no-op, unless its contents have changed, in which case the load fails.
"""
