"""Inputs: landed tables, text files, topic records and a lookup re-read on an interval."""
