"""Idempotent batch jobs that repair, rebuild or refresh the stored layers."""
