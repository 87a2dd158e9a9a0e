"""Flowloom: load, audit, prepare and classify labelled network-flow captures on Spark."""

__version__ = "0.1.0"
