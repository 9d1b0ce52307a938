"""Tables, dimensions and topics."""

from gearwatch.sources.tables import publish_dimension, read_dimension, read_table, write_dimension
from gearwatch.sources.topics import Topic

__all__ = ["Topic", "publish_dimension", "read_dimension", "read_table", "write_dimension"]
