"""Lightweight models of the device fleet, each fitted from Spark aggregates."""
