"""Fitted models. All passes over the data run in Spark; only fixed-size aggregates are processed on the driver."""
