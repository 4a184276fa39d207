"""Incremental jobs: price bookings and total paysheets as they arrive."""
