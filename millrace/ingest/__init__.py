"""Ingestion of raw text into typed tables: type inference, casting and loading of uploaded files."""
