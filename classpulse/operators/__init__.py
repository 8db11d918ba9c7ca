"""DataFrame-to-DataFrame operators. They never read storage, the clock or collect rows."""
