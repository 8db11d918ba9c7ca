"""classpulse: Spark jobs that turn an online-learning product's raw feeds into
daily feature tables, pronunciation diagnostics and a sales-lead funnel."""

__version__ = "0.1.0"
