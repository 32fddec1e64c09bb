"""Scans and sinks: landed files in, dated snapshots and warehouse tables out."""
