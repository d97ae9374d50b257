"""Extract, load and transform stock quotes, news searches and payment reports on Spark."""

__version__ = "0.1.0"
