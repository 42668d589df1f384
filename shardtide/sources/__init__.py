"""Readers, writers, state stores and the connector to a remote log service."""
