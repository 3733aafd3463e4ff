"""Data sinks. All writes are idempotent: a redelivered load is stored only once."""
