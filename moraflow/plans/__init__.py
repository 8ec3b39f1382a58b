"""Runnable jobs: each reads a folder of stored tables and returns or writes results."""
