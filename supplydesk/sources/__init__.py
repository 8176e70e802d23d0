"""Typed table sources and the sinks that write snapshots, reports and exports."""
