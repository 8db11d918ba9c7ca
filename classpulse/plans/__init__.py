"""Runnable jobs: read the feeds, chain the operators, write the outputs."""
