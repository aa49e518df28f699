"""Output sinks: warehouse tables, the load journal and incrementally updated tables."""
