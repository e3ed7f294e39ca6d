"""Publish the strategy report, either standalone or as the last step of a full refresh."""
