"""Table sinks with atomic writes, and the load protocol."""
