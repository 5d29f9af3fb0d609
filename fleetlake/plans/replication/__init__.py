"""Replication analysis based on the multi-writer change log and replica log positions."""
