"""Readers for the accounting exports, and result storage that makes jobs safe to restart."""
