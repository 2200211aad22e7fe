"""Ingestion of plain text from files and sockets into feeds and topics."""
