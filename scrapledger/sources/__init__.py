"""Readers and writers: landed files, structure documents, stored tables and the extract."""
