"""Visitor behavior over time and across both logs. Visitors are identified by raw IP address."""
