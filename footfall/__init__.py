"""Footfall: district-level visitor and weather analytics on Spark."""
