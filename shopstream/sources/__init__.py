"""Readers for the warehouse tables and raw feeds, batch and streaming."""
