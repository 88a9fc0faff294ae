"""Readers and writers: declared schemas, Latin-1 CSV sheets, prediction topics."""
