"""Feed schemas, feed readers and the table store."""

from ordermill.sources.feeds import Feeds
from ordermill.sources.store import BlockTable, TableStore, checkpoint_root

__all__ = ["BlockTable", "Feeds", "TableStore", "checkpoint_root"]
