"""Idempotent batch jobs that write to tables and object stores."""
