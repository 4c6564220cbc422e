"""Jobs that write to a store. Each is idempotent and safe to rerun after an interruption."""
