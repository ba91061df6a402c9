"""Readers for the warehouse inputs."""

from clickledger.sources.tables import (
    TOPIC_SCHEMA,
    read_dictionary,
    read_table,
    read_topic,
    read_words,
    table_path,
)

__all__ = ["TOPIC_SCHEMA", "read_dictionary", "read_table", "read_topic", "read_words", "table_path"]
