"""Readers for tables, message topics and raw files, batch and streaming."""
from rivulet.sources.tables import read_table
from rivulet.sources.topics import (read_envelopes, read_topic, replay_topic,
                                    stream_envelopes, stream_table)

__all__ = [
            "read_table",
           "read_envelopes", "read_topic", "replay_topic", "stream_envelopes",
           "stream_table"]
