"""Hardening, roles and privileges, row-level policies, and the audit log."""
