"""Jobs that update a warehouse. Each is safe to interrupt at any point and rerun."""
