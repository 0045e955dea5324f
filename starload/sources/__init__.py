"""Readers for the raw daily inputs and the warehouse tables, and the fact sink."""
