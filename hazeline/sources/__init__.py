"""Readers for landed API responses and configuration lists, and storage for warehouse tables."""
