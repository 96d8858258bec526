"""Runnable jobs: each reads a tables folder and returns, and where asked writes, its result."""
